WITH all_lines AS NOT MATERIALIZED (
  SELECT *,
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
      THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_day,
    CASE WHEN regexp_full_match(order_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      THEN TRY_CAST(order_time AS TIME) END AS time_of_day,
    order_day + time_of_day AS moment,
    strftime(order_day, '%Y-%m') AS order_month,
    (dayofweek(order_day) + 1)::INT AS day_of_week,
    quantity * price AS total_price,
    round(TRY_CAST(price::VARCHAR AS DECIMAL(30, 12)) * 100)::HUGEINT AS cents
  FROM (SELECT * FROM pizza_sales UNION ALL BY NAME SELECT * FROM sales_uploads)
),
sales AS (SELECT * EXCLUDE (upload_id, received_at) FROM all_lines WHERE upload_id IS NULL),
sold AS (SELECT * FROM sales WHERE quantity > 0),
uploads AS (SELECT * FROM all_lines WHERE upload_id IS NOT NULL),
current_uploads AS (
  SELECT * FROM uploads WHERE order_id IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY order_id ORDER BY received_at DESC, upload_id DESC) = 1
),
enriched AS (
  SELECT * FROM sold LEFT JOIN pizza_categories USING (pizza_name) LEFT JOIN pizza_ingredients USING (pizza_name)
),
lowest_category AS (SELECT pizza_name, min(category) AS category FROM pizza_categories GROUP BY ALL),
categorised AS (SELECT * FROM sold LEFT JOIN lowest_category USING (pizza_name)),
lowest_list AS (SELECT pizza_name, min(ingredients) AS ingredients FROM pizza_ingredients GROUP BY ALL),
recipe AS (
  SELECT DISTINCT pizza_name, lower(trim(entry, ' ')) AS ingredient
  FROM (SELECT pizza_name, unnest(ingredients) AS entry FROM pizza_ingredients)
  WHERE pizza_name IS NOT NULL AND trim(entry, ' ') <> ''
),
basket AS (SELECT DISTINCT order_id, pizza_name FROM sold WHERE order_id IS NOT NULL AND pizza_name IS NOT NULL),
usable_loads AS (SELECT * FROM category_loads WHERE length(pizza_name) <= 50 AND length(category) <= 50),
period_ranking AS (
  SELECT category, count(*) AS total_orders,
    row_number() OVER (ORDER BY count(*) DESC, category NULLS LAST)::INT AS place
  FROM pizza_sales LEFT JOIN pizza_categories USING (pizza_name)
  WHERE order_date BETWEEN '2015-01-01' AND '2015-01-08'
  GROUP BY category
),
csv_cells AS (
  SELECT *, line_no <> 1 AND trim(line_text, ' ') <> '' AS is_data,
    list_transform(
      regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
      lambda cell: nullif(
        CASE WHEN regexp_full_match(cell, '"(?:[^"]|"")*"') THEN replace(cell[2:-2], '""', '"') ELSE cell END, ''
      )
    ) AS cells
  FROM sales_csv_lines
),
exported AS (
  SELECT file_name, line_no,
    TRY_CAST(regexp_extract(cells[1], '^[+-]?\d+$') AS BIGINT) AS order_id,
    cells[2] AS order_date, cells[3] AS order_time, cells[4] AS pizza_name,
    TRY_CAST(regexp_extract(cells[5], '^[+-]?\d+$') AS INT) AS quantity,
    TRY_CAST(regexp_extract(cells[6], '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS price
  FROM csv_cells WHERE is_data
),
json_arrays AS (
  SELECT file_name, received_at, json_extract(document, '$[*]') AS elements
  FROM (SELECT *, CASE WHEN json_valid(json_text) THEN json_text END AS document FROM ingredient_files)
  WHERE json_type(document) = 'ARRAY'
),
received_lists AS (
  SELECT file_name, received_at, position, element ->> 'pizza_name' AS pizza_name,
    CASE WHEN json_type(element, '$.ingredients') = 'ARRAY'
      THEN from_json(element -> 'ingredients', '["VARCHAR"]') END AS ingredients
  FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS position FROM json_arrays)
  QUALIFY bool_and(
    coalesce(json_type(element), 'NULL') = 'OBJECT'
    AND coalesce(json_type(element, '$.pizza_name'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(element, '$.ingredients'), 'NULL') IN ('ARRAY', 'NULL')
    AND list_has_all(['VARCHAR', 'NULL'], json_type(element, '$.ingredients[*]'))
  ) OVER (PARTITION BY file_name)
)
