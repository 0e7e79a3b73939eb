SELECT category, count(*) AS total_orders FROM pizza_sales LEFT JOIN pizza_categories USING (pizza_name)
GROUP BY category ORDER BY total_orders DESC, category NULLS LAST
