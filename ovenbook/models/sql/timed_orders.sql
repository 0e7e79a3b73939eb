SELECT order_id, count(*) AS line_count, sum(quantity)::BIGINT AS units, epoch(min(time_of_day))::INT AS second_of_day
FROM sold WHERE order_id IS NOT NULL AND time_of_day IS NOT NULL GROUP BY order_id
