SELECT pizza_name, order_date, order_time, count(*) OVER same_moment AS matching_lines, order_id, ingredients
FROM pizza_sales LEFT JOIN lowest_list USING (pizza_name)
WINDOW same_moment AS (PARTITION BY order_date, order_time)
QUALIFY row_number() OVER (same_moment ORDER BY order_id NULLS LAST, pizza_name NULLS LAST) = 1
