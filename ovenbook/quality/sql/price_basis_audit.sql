WITH charged AS (
  SELECT * FROM sold WHERE pizza_name IS NOT NULL AND order_day IS NOT NULL AND isfinite(price) AND price > 0
), unit_prices AS (
  SELECT pizza_name, order_day, cents AS unit FROM charged WHERE quantity = 1 GROUP BY pizza_name, order_day, cents
  QUALIFY row_number() OVER (PARTITION BY pizza_name, order_day ORDER BY count(*) DESC, cents) = 1
), checked AS (
  SELECT *, CASE WHEN unit IS NULL THEN 'unknown' WHEN cents = unit THEN 'unit'
    WHEN cents = quantity * unit THEN 'line' ELSE 'other' END AS price_basis
  FROM charged LEFT JOIN unit_prices USING (pizza_name, order_day) WHERE quantity > 1
)
SELECT pizza_name, price_basis, count(*) AS line_count, sum(quantity * cents) / 100 AS stated_revenue,
  sum(CASE price_basis WHEN 'line' THEN cents ELSE quantity * cents END) / 100 AS corrected_revenue
FROM checked GROUP BY ALL
