SELECT upload_id, order_id, order_date, order_time, pizza_name, quantity, price, category, ingredients,
  total_price, day_of_week
FROM uploads LEFT JOIN pizza_categories USING (pizza_name) LEFT JOIN pizza_ingredients USING (pizza_name)
WHERE quantity > 0
