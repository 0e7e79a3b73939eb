WITH daily AS (
  SELECT pizza_name, order_day, coalesce(sum(quantity * cents), 0) AS cents
  FROM sold WHERE order_day IS NOT NULL GROUP BY ALL
)
SELECT pizza_name, order_day, cents / 100 AS revenue,
  sum(cents) OVER (in_order RANGE INTERVAL 6 DAYS PRECEDING) / 100 AS revenue_7d,
  sum(cents) OVER (in_order RANGE INTERVAL 27 DAYS PRECEDING) / 100 AS revenue_28d,
  sum(cents) OVER in_order / 100 AS revenue_to_date
FROM daily WINDOW in_order AS (PARTITION BY pizza_name ORDER BY order_day)
