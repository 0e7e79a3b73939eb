SELECT order_id, min(moment) AS ordered_at, count(*) AS line_count, sum(quantity)::BIGINT AS units,
  sum(total_price) AS total_price, list_sort(list_distinct(list(pizza_name))) AS pizza_names
FROM sold WHERE order_id IS NOT NULL GROUP BY order_id
