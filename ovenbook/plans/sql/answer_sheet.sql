SELECT 1 AS question, subject, count(pizza_name) AS total_orders, NULL::VARCHAR[] AS ingredients,
  NULL::INT AS place
FROM (VALUES ('cali_ckn'), ('ember_house')) AS asked(subject)
LEFT JOIN pizza_sales ON pizza_name = subject AND order_date = '2015-01-04'
GROUP BY subject
UNION ALL (
  SELECT 2, pizza_name, NULL, ingredients, NULL
  FROM pizza_sales LEFT JOIN lowest_list USING (pizza_name)
  WHERE order_date = '2015-01-02' AND order_time = '18:27:50'
  ORDER BY order_id NULLS LAST, pizza_name NULLS LAST LIMIT 1
)
UNION ALL
SELECT 3, category, total_orders, NULL, place FROM period_ranking
