WITH known AS (
  SELECT pizza_name, min(lower(trim(category, ' '))) AS known_category FROM pizza_categories
  WHERE trim(category, ' ') <> '' GROUP BY pizza_name HAVING count(DISTINCT lower(trim(category, ' '))) = 1
)
SELECT DISTINCT pizza_name, known_category,
  CASE WHEN known_category IS NULL THEN 'unlabelled' WHEN length(pizza_name) % 5 = 0 THEN 'test' ELSE 'train' END
    AS data_split
FROM recipe LEFT JOIN known USING (pizza_name)
