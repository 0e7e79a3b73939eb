SELECT *, count(*) AS copies FROM pizza_sales WHERE order_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT *, 1 FROM pizza_sales WHERE order_id IS NULL
