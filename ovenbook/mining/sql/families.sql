WITH RECURSIVE sized AS (SELECT *, count(*) OVER (PARTITION BY pizza_name) AS size FROM recipe),
links AS MATERIALIZED (
  SELECT a.pizza_name, b.pizza_name AS other
  FROM sized AS a JOIN sized AS b ON a.ingredient = b.ingredient
  GROUP BY a.pizza_name, b.pizza_name, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
), reached(pizza_name, origin) AS (
  SELECT pizza_name, pizza_name FROM pizza_ingredients
  WHERE pizza_name IS NOT NULL AND pizza_name NOT IN (SELECT pizza_name FROM links WHERE other < pizza_name)
  UNION SELECT other, origin FROM reached JOIN links USING (pizza_name)
)
SELECT pizza_name, min(origin) AS family_name, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY pizza_name
