SELECT file_name, line_no, line_text,
  CASE
    WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){6}') THEN 'cell_count'
    WHEN cells[1] IS NOT NULL AND order_id IS NULL THEN 'order_id'
    WHEN NOT regexp_full_match(order_date, '\d{4}-\d\d-\d\d') OR order_date < '0001'
      OR (order_date IS NOT NULL AND try_strptime(order_date, '%Y-%m-%d') IS NULL) THEN 'order_date'
    WHEN NOT regexp_full_match(order_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'order_time'
    WHEN cells[5] IS NOT NULL AND quantity IS NULL THEN 'quantity'
    WHEN cells[6] IS NOT NULL AND price IS NULL THEN 'price'
    ELSE 'accepted'
  END AS verdict
FROM csv_cells JOIN exported USING (file_name, line_no)
