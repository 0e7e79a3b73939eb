WITH selling AS (
  SELECT DISTINCT pizza_name, order_day, true AS sells FROM sold
  WHERE pizza_name IS NOT NULL AND order_day IS NOT NULL
), every_day AS (
  SELECT *, count(sells) OVER (PARTITION BY pizza_name ORDER BY order_day) AS sales_before
  FROM (SELECT DISTINCT pizza_name FROM selling) JOIN (SELECT DISTINCT order_day FROM selling) ON true
  LEFT JOIN selling USING (pizza_name, order_day)
)
SELECT pizza_name, min(order_day) AS first_day, max(order_day) AS last_day, count(*) AS trading_days,
  max(order_day) = (SELECT max(order_day) FROM selling) AS still_open
FROM every_day WHERE sells IS NULL AND sales_before > 0
GROUP BY pizza_name, sales_before HAVING count(*) >= 7
