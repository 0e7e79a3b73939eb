WITH valued AS (
  SELECT order_month, sum(total_price) AS value FROM sold
  WHERE order_id IS NOT NULL AND isfinite(price) AND order_day IS NOT NULL GROUP BY order_month, order_id
)
SELECT order_month, count(*) AS order_count, avg(value) AS mean_value, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.99) AS p99, max(value) AS max_value
FROM valued GROUP BY order_month
