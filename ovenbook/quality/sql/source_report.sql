WITH counted AS (
  SELECT 'csv' AS source_kind, file_name AS source_name, count(*) FILTER (is_data) AS row_count
  FROM csv_cells GROUP BY file_name
  UNION ALL
  SELECT 'json', file_name, CASE WHEN regexp_full_match(json_text, '\s*') THEN 0 ELSE len(elements) END
  FROM ingredient_files LEFT JOIN json_arrays USING (file_name)
  UNION ALL SELECT 'parquet', 'pizza_sales', count(*) FROM pizza_sales
  UNION ALL SELECT 'table', 'pizza_categories', count(*) FROM pizza_categories
)
SELECT source_kind, source_name,
  CASE WHEN row_count IS NULL THEN 'unreadable' WHEN row_count = 0 THEN 'empty' ELSE 'ok' END AS status, row_count
FROM counted
UNION ALL SELECT 'parquet', 'earlier_results', 'missing', NULL
