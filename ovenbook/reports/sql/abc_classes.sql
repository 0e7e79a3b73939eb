WITH earners AS (
  SELECT pizza_name, sum(quantity * cents) AS earned FROM sold WHERE pizza_name IS NOT NULL
  GROUP BY pizza_name HAVING earned > 0
), ranked AS (
  SELECT *, row_number() OVER ranking AS place, sum(earned) OVER ranking AS through, sum(earned) OVER () AS whole
  FROM earners WINDOW ranking AS (ORDER BY earned DESC, pizza_name)
)
SELECT pizza_name, earned / 100 AS revenue, place, through / whole AS cumulative_share,
  CASE WHEN (through - earned) * 100 < 80 * whole THEN 'A'
    WHEN (through - earned) * 100 < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
