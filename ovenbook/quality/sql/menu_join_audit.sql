WITH tallies AS (
  SELECT pizza_name, count(*) FILTER (quantity > 0) AS sold_lines,
    coalesce(sum(total_price) FILTER (quantity > 0), 0) AS revenue, count(category) AS category_rows,
    count(DISTINCT category) AS category_count, count(is_list) AS ingredient_rows
  FROM (
    SELECT * FROM sales UNION ALL BY NAME SELECT * FROM pizza_categories
    UNION ALL BY NAME SELECT pizza_name, true AS is_list FROM pizza_ingredients
  )
  WHERE pizza_name IS NOT NULL GROUP BY pizza_name
)
SELECT * EXCLUDE copies, sold_lines * copies AS enriched_lines, revenue * (copies - 1) AS surplus_revenue
FROM (SELECT *, greatest(1, category_rows) * greatest(1, ingredient_rows) AS copies FROM tallies)
