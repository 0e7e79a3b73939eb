SELECT * FROM pizza_sales ORDER BY ALL DESC NULLS LAST LIMIT 20
