WITH verdicts AS (
  SELECT file_name,
    regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){6}')
    AND (cells[1] IS NULL OR order_id IS NOT NULL)
    AND (order_date IS NULL OR regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
      AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL)
    AND (order_time IS NULL OR regexp_full_match(order_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'))
    AND (cells[5] IS NULL OR quantity IS NOT NULL)
    AND (cells[6] IS NULL OR price IS NOT NULL) AS accepted
  FROM csv_cells JOIN exported USING (file_name, line_no)
), counts AS (
  SELECT file_name, count(*) AS data_lines, count(*) FILTER (accepted) AS accepted_lines FROM verdicts GROUP BY ALL
), files AS (
  SELECT file_name, list(line_text ORDER BY line_no) AS content, min(cells) FILTER (line_no = 1) AS header,
    ['order_id', 'order_date', 'order_time', 'pizza_name', 'quantity', 'price'] AS declared
  FROM csv_cells GROUP BY file_name
), judged AS (
  SELECT *, min(file_name) OVER (PARTITION BY content) AS original,
    CASE WHEN data_lines IS NULL THEN 'empty' WHEN original < file_name THEN 'resent'
      WHEN header[1:6] = declared AND list_has_all(declared, header) THEN 'loaded' ELSE 'bad_header' END AS status
  FROM files LEFT JOIN counts USING (file_name)
)
SELECT file_name, CASE WHEN file_name < 'sales_20150101' THEN 1 ELSE 2 END AS run_no, status,
  CASE status WHEN 'resent' THEN original END AS copy_of, coalesce(data_lines, 0) AS data_lines,
  CASE status WHEN 'loaded' THEN accepted_lines ELSE 0 END AS staged_lines,
  CASE status WHEN 'loaded' THEN data_lines - accepted_lines ELSE 0 END AS rejected_lines
FROM judged
