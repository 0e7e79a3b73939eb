SELECT pizza_name, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price, entries
FROM sold JOIN (SELECT pizza_name, list(ingredient) AS entries FROM recipe GROUP BY ALL) USING (pizza_name)
WHERE quantity = 1 AND isfinite(price) AND price > 0
GROUP BY pizza_name, entries HAVING count(*) >= 3
