SELECT request_id, count(line.pizza_name) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS units
FROM question_requests AS request
LEFT JOIN sales AS line ON line.pizza_name = request.pizza_name AND order_day = start_date
WHERE question = 'pizza_orders'
GROUP BY request_id
