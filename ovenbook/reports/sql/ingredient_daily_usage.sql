SELECT order_day, ingredient, sum(quantity)::BIGINT AS portions, count(DISTINCT pizza_name) AS pizza_count
FROM sold JOIN recipe USING (pizza_name) WHERE order_day IS NOT NULL GROUP BY ALL
