WITH versions AS (
  SELECT order_id, received_at, upload_id, coalesce(sum(quantity), 0) AS units,
    list_sort(list(row(order_date, order_time, pizza_name, quantity, price))) AS content
  FROM all_lines SEMI JOIN sales_uploads USING (order_id) GROUP BY ALL
)
SELECT order_id, (count(upload_id) OVER in_order)::INT AS version_no, upload_id, received_at,
  CASE WHEN lag(content) OVER in_order IS NULL THEN 'new'
    WHEN lag(content) OVER in_order IS NOT DISTINCT FROM content THEN 'same' ELSE 'changed' END AS change_kind,
  (units - lag(units, 1, 0) OVER in_order)::BIGINT AS units_delta
FROM versions
WINDOW in_order AS (PARTITION BY order_id ORDER BY received_at NULLS FIRST, upload_id)
QUALIFY version_no > 0
