WITH daily AS (
  SELECT pizza_name, order_day, cents FROM sold
  WHERE quantity = 1 AND pizza_name IS NOT NULL AND order_day IS NOT NULL AND isfinite(price) AND price > 0
  GROUP BY pizza_name, order_day, cents
  QUALIFY row_number() OVER (PARTITION BY pizza_name, order_day ORDER BY count(*) DESC, cents) = 1
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY pizza_name ORDER BY order_day)
    - row_number() OVER (PARTITION BY pizza_name, cents ORDER BY order_day) AS run
  FROM daily
)
SELECT pizza_name, min(order_day) AS first_day, max(order_day) AS last_day, cents / 100 AS list_price,
  count(*) AS priced_days, lag(cents) OVER (PARTITION BY pizza_name ORDER BY min(order_day)) / 100 AS previous_price
FROM runs GROUP BY pizza_name, cents, run
