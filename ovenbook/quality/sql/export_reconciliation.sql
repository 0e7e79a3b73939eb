WITH copies AS (
  SELECT order_id, order_date, order_time, pizza_name, quantity, price,
    count(*) FILTER (file_name IS NULL) AS staged, count(file_name) AS in_export
  FROM (SELECT * FROM pizza_sales UNION ALL BY NAME SELECT * FROM exported) GROUP BY ALL
)
SELECT
  CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
    THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_day,
  sum(least(staged, in_export))::BIGINT AS matched_lines,
  sum(greatest(staged - in_export, 0))::BIGINT AS only_staged,
  sum(greatest(in_export - staged, 0))::BIGINT AS only_export,
  coalesce(sum(quantity * price * staged) FILTER (quantity > 0 AND staged > 0), 0) AS staged_revenue,
  coalesce(sum(quantity * price * in_export) FILTER (quantity > 0 AND in_export > 0), 0) AS export_revenue
FROM copies GROUP BY 1
