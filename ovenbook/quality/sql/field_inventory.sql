WITH RECURSIVE found(file_name, field_path, value) AS (
  SELECT file_name, '$[]', unnest(elements) FROM json_arrays
  UNION ALL
  SELECT file_name, field_path || CASE json_type(found.value) WHEN 'ARRAY' THEN '[]' ELSE '.' || child.key END,
    child.value
  FROM found, json_each(found.value) AS child
  WHERE json_type(found.value) IN ('ARRAY', 'OBJECT')
)
SELECT field_path,
  CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
    WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE lower(coalesce(json_type(value), 'null')) END AS json_type,
  count(*) AS value_count, count(DISTINCT file_name) AS file_count
FROM found GROUP BY 1, 2
