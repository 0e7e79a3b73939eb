SELECT order_id, min(order_day) AS order_day, count(*) AS line_count, sum(quantity)::BIGINT AS units
FROM sold WHERE order_id IS NOT NULL AND sold.order_day IS NOT NULL GROUP BY order_id
