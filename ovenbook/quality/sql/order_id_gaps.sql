WITH neighbours AS (
  SELECT order_id::HUGEINT AS below, lead(order_id) OVER (ORDER BY order_id) AS above
  FROM (SELECT DISTINCT order_id FROM pizza_sales WHERE order_id IS NOT NULL)
  QUALIFY above > below + 1
)
SELECT (below + 1)::BIGINT AS first_missing, above - 1 AS last_missing,
  (above - below - 1)::BIGINT AS missing_count, count(DISTINCT order_id) AS uploaded_count
FROM neighbours LEFT JOIN sales_uploads ON order_id > below AND order_id < above
GROUP BY below, above
