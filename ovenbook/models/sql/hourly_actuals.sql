WITH hourly AS (
  SELECT order_day, hour(moment) AS order_hour, count(DISTINCT order_id) AS placed
  FROM sold WHERE moment IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL
), means AS (
  SELECT order_hour, sum(placed) / (SELECT DATE '2015-01-04' - min(order_day) FROM hourly) AS mean
  FROM hourly WHERE order_day < '2015-01-04' GROUP BY order_hour
), ahead AS (
  SELECT DATE '2015-01-04' + (slot // 24)::INT AS order_day, (slot % 24)::INT AS order_hour
  FROM range(672) AS slots(slot)
)
SELECT order_day, order_hour, coalesce(placed, 0) AS actual_orders, coalesce(mean, 0) AS baseline_orders
FROM ahead LEFT JOIN hourly USING (order_day, order_hour) LEFT JOIN means USING (order_hour)
