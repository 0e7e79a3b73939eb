SELECT pizza_name, * EXCLUDE pizza_name FROM pizza_sales LEFT JOIN pizza_ingredients USING (pizza_name)
