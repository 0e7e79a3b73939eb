SELECT order_day,
  row_number() OVER (PARTITION BY order_day ORDER BY count(DISTINCT order_id) DESC, pizza_name)::INT AS place,
  pizza_name, count(DISTINCT order_id) AS order_count
FROM uploads WHERE quantity > 0 AND order_id IS NOT NULL AND pizza_name IS NOT NULL AND order_day IS NOT NULL
GROUP BY order_day, pizza_name QUALIFY place <= 5
