WITH files AS (
  SELECT file_name, ['order_id', 'order_date', 'order_time', 'pizza_name', 'quantity', 'price'] AS declared,
    coalesce(min(cells) FILTER (line_no = 1), []) AS found
  FROM csv_cells GROUP BY file_name
)
SELECT file_name, column_name, list_position(declared, column_name) AS expected_position,
  list_position(found, column_name) AS found_position,
  CASE WHEN expected_position IS NULL THEN 'extra' WHEN found_position IS NULL THEN 'missing'
    WHEN expected_position = found_position THEN 'ok' ELSE 'moved' END AS status
FROM (SELECT *, unnest(list_distinct(declared || found)) AS column_name FROM files)
