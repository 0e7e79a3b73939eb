WITH unit_prices AS (
  SELECT pizza_name, order_day, cents AS unit FROM sold WHERE quantity = 1 AND cents > 0
  GROUP BY pizza_name, order_day, cents
  QUALIFY row_number() OVER (PARTITION BY pizza_name, order_day ORDER BY count(*) DESC, cents) = 1
), kept AS (
  SELECT DISTINCT * FROM sold WHERE order_id IS NOT NULL UNION ALL SELECT * FROM sold WHERE order_id IS NULL
), steps AS (
  SELECT order_month, cents, quantity * cents AS published FROM enriched
  UNION ALL BY NAME SELECT order_month, cents, quantity * cents AS staged FROM sold
  UNION ALL BY NAME
  SELECT order_month, cents, quantity * cents AS deduplicated,
    CASE WHEN cents = quantity * unit THEN cents ELSE quantity * cents END AS restated
  FROM kept LEFT JOIN unit_prices USING (pizza_name, order_day)
)
SELECT order_month, sum(published) / 100 AS published_revenue,
  (sum(published) - sum(staged)) / 100 AS from_menu_repeats,
  (sum(staged) - sum(deduplicated)) / 100 AS from_repeated_lines,
  (sum(deduplicated) - sum(restated)) / 100 AS from_line_prices, sum(restated) / 100 AS restated_revenue
FROM steps WHERE cents IS NOT NULL GROUP BY order_month
