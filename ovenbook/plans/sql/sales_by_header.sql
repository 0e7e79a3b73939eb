WITH headers AS (
  SELECT file_name, list_transform(cells, lambda cell: lower(trim(cell, ' '))) AS names
  FROM csv_cells WHERE line_no = 1
)
SELECT file_name, line_no,
  TRY_CAST(regexp_extract(cells[list_position(names, 'order_id')], '^[+-]?\d+$') AS BIGINT) AS order_id,
  cells[list_position(names, 'order_date')] AS order_date,
  cells[list_position(names, 'order_time')] AS order_time,
  cells[list_position(names, 'pizza_name')] AS pizza_name,
  TRY_CAST(regexp_extract(cells[list_position(names, 'quantity')], '^[+-]?\d+$') AS INT) AS quantity,
  TRY_CAST(regexp_extract(cells[list_position(names, 'price')], '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS price
FROM csv_cells LEFT JOIN headers USING (file_name)
WHERE is_data
