WITH sized AS (SELECT *, count(*) OVER (PARTITION BY pizza_name) AS size FROM recipe),
pairs AS (
  SELECT a.pizza_name, b.pizza_name AS substitute, count(*)::INT AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS similarity
  FROM sized AS a JOIN sized AS b ON a.ingredient = b.ingredient AND a.pizza_name <> b.pizza_name
  GROUP BY a.pizza_name, b.pizza_name, a.size, b.size HAVING similarity >= 0.5
)
SELECT pizza_name, row_number() OVER (PARTITION BY pizza_name ORDER BY similarity DESC, substitute)::INT AS place,
  substitute, shared_count, similarity
FROM pairs QUALIFY place <= 5
