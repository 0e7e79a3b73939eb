SELECT order_day < '2015-01-04' AS is_training, list(DISTINCT pizza_name) AS pizza_names
FROM sold WHERE order_id IS NOT NULL AND pizza_name IS NOT NULL AND order_day IS NOT NULL
GROUP BY is_training, order_id
