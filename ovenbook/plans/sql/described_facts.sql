SELECT order_id, coalesce(strftime(order_day, '%Y%m%d')::INT, 0) AS date_key, day_of_week, pizza_name, category,
  coalesce(recipe_size, 0)::INT AS ingredient_count, quantity, total_price
FROM categorised LEFT JOIN (SELECT pizza_name, count(*) AS recipe_size FROM recipe GROUP BY ALL) USING (pizza_name)
