WITH effective AS (
  SELECT pizza_name, loaded_at, arg_max(category, load_id) AS category FROM usable_loads GROUP BY ALL
), changes AS (
  SELECT * FROM effective
  QUALIFY category IS DISTINCT FROM lag(category) OVER (PARTITION BY pizza_name ORDER BY loaded_at)
)
SELECT pizza_name, loaded_at AS valid_from,
  lead(loaded_at) OVER (PARTITION BY pizza_name ORDER BY loaded_at) AS valid_to, category,
  valid_to IS NULL AS is_current
FROM changes
