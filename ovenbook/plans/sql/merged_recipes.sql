WITH winners AS (
  SELECT pizza_name, ingredients, file_name FROM received_lists
  WHERE pizza_name IS NOT NULL AND ingredients IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pizza_name ORDER BY received_at DESC, file_name DESC, position DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT pizza_name, ingredients, NULL FROM pizza_ingredients ANTI JOIN winners USING (pizza_name)
