WITH names(column_name, is_text) AS (
  VALUES ('order_id', false), ('order_date', true), ('order_time', true), ('pizza_name', true),
    ('quantity', false), ('price', false)
), as_text AS (
  SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (if(price = 0, 0, price) AS price) FROM pizza_sales)
), counted AS (
  SELECT column_name, value, TRY_CAST(value AS DOUBLE) AS number, count(*) AS copies
  FROM (UNPIVOT as_text ON COLUMNS(*) INTO NAME column_name VALUE value)
  GROUP BY ALL
)
SELECT column_name, ((SELECT count(*) FROM pizza_sales) - coalesce(sum(copies), 0))::BIGINT AS null_count,
  count(value) AS distinct_count, coalesce(max(copies), 0) AS top_count,
  min(number) FILTER (NOT is_text AND isfinite(number)) AS min_number,
  max(number) FILTER (NOT is_text AND isfinite(number)) AS max_number,
  min(value) FILTER (is_text) AS min_text, max(value) FILTER (is_text) AS max_text,
  (max(length(value)) FILTER (is_text))::INT AS max_length
FROM names LEFT JOIN counted USING (column_name)
GROUP BY column_name
