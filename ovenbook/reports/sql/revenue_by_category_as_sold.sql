WITH effective AS (
  SELECT pizza_name, loaded_at, arg_max(category, load_id) AS category FROM usable_loads GROUP BY ALL
)
SELECT order_month, coalesce(effective.category, line.category) AS category, count(*) AS line_count,
  coalesce(sum(total_price), 0) AS revenue
FROM (SELECT * FROM categorised WHERE moment IS NOT NULL) AS line
ASOF LEFT JOIN effective ON effective.pizza_name = line.pizza_name AND moment >= loaded_at
GROUP BY 1, 2
