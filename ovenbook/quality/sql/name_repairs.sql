WITH names AS (
  SELECT pizza_name, count(*) FILTER (NOT on_menu) AS line_count, bool_or(on_menu) AS on_menu,
    replace(trim(lower(pizza_name), ' ' || chr(160)), ' ', '_') AS plain
  FROM (
    SELECT pizza_name, false AS on_menu FROM pizza_sales
    UNION ALL SELECT pizza_name, true FROM pizza_categories
    UNION ALL SELECT pizza_name, true FROM pizza_ingredients
  )
  WHERE pizza_name IS NOT NULL GROUP BY pizza_name
), letters AS (
  SELECT pizza_name, unnest(regexp_extract_all(plain, '(?s).')) AS letter, unnest(range(length(plain))) AS position
  FROM names
), spelt AS (
  -- DuckDB measures edits in bytes, so each of the up to 127 different characters is given one byte.
  SELECT pizza_name, string_agg(chr(code::INT), '' ORDER BY position) AS bytes
  FROM (SELECT *, dense_rank() OVER (ORDER BY letter) AS code FROM letters) GROUP BY pizza_name
), words AS (
  SELECT *, coalesce(bytes, '') AS word FROM names LEFT JOIN spelt USING (pizza_name)
), near AS (
  SELECT typed.pizza_name, menu.pizza_name AS suggested_name,
    levenshtein(typed.word, menu.word)::INT AS edit_distance
  FROM words AS typed JOIN words AS menu ON abs(length(typed.word) - length(menu.word)) <= 2
  WHERE menu.on_menu AND NOT typed.on_menu
  QUALIFY row_number() OVER (PARTITION BY typed.pizza_name ORDER BY edit_distance, suggested_name) = 1
    AND edit_distance <= 2
)
SELECT pizza_name, line_count, suggested_name, edit_distance
FROM names LEFT JOIN near USING (pizza_name) WHERE NOT on_menu
