WITH rerun AS (
  SELECT order_id, order_date, order_month, pizza_name, quantity, price FROM sales
  WHERE order_day IS NULL OR order_day NOT BETWEEN '2015-01-01' AND '2015-01-08'
  UNION ALL
  SELECT order_id, order_date, '2015-01', pizza_name, quantity, price FROM exported
  WHERE regexp_full_match(order_date, '2015-01-0[1-8]')
), corrected AS (
  SELECT * FROM rerun ANTI JOIN sales_uploads USING (order_id)
  UNION ALL SELECT order_id, order_date, order_month, pizza_name, quantity, price FROM current_uploads
), joined AS (
  SELECT *, quantity * price AS total_price
  FROM corrected LEFT JOIN pizza_categories USING (pizza_name) LEFT JOIN pizza_ingredients USING (pizza_name)
  WHERE quantity > 0
), figures AS (
  SELECT 'category_revenue' AS report, category AS subject, sum(total_price) AS figure FROM joined GROUP BY category
  UNION ALL SELECT 'pizza_revenue', pizza_name, sum(total_price) FROM joined GROUP BY pizza_name
  UNION ALL SELECT 'staged_month', coalesce(order_month, 'undated'), count(*) FROM corrected GROUP BY order_month
  UNION ALL
  SELECT 'category_ranking', category, count(*) FROM corrected LEFT JOIN pizza_categories USING (pizza_name)
  WHERE order_date BETWEEN '2015-01-01' AND '2015-01-08' GROUP BY category
)
SELECT * FROM figures
UNION ALL SELECT 'row_count', 'staged_sales', count(*) FROM corrected
UNION ALL SELECT 'row_count', 'enriched_sales', count(*) FROM joined
UNION ALL
SELECT 'row_count', dataset, count(report)
FROM (VALUES ('category_revenue'), ('pizza_revenue'), ('category_ranking')) AS datasets(dataset)
LEFT JOIN figures ON report = dataset GROUP BY dataset
