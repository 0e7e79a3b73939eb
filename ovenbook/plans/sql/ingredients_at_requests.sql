SELECT request_id, count(*) OVER (PARTITION BY request_id) AS matching_lines, order_id, line.pizza_name,
  ingredients
FROM question_requests AS request
JOIN sales AS line ON order_day = start_date AND line.order_time = request.order_time
LEFT JOIN lowest_list ON lowest_list.pizza_name = line.pizza_name
WHERE question = 'ingredients_at'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY order_id NULLS LAST, line.pizza_name NULLS LAST) = 1
