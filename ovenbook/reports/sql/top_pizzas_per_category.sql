SELECT order_month, category,
  row_number() OVER (PARTITION BY order_month, category ORDER BY sum(quantity) DESC, pizza_name)::INT AS place,
  pizza_name, sum(quantity)::BIGINT AS units,
  sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY order_month, category) AS unit_share
FROM categorised WHERE pizza_name IS NOT NULL AND order_day IS NOT NULL
GROUP BY order_month, category, pizza_name
QUALIFY place <= 3
