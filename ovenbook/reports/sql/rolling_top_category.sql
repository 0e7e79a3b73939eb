WITH periods AS (
  SELECT order_day + ahead::INT AS end_day, category, count(*) AS total_orders
  FROM (SELECT *, unnest(range(8)) AS ahead FROM sales LEFT JOIN pizza_categories USING (pizza_name))
  GROUP BY ALL
)
SELECT *, total_orders - lead(total_orders, 1, 0) OVER ranking AS lead_orders
FROM periods WHERE end_day <= (SELECT max(order_day) FROM sales)
WINDOW ranking AS (PARTITION BY end_day ORDER BY total_orders DESC, category NULLS LAST)
QUALIFY row_number() OVER ranking = 1
