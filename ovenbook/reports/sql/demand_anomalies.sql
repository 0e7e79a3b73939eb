WITH daily AS (
  SELECT category, order_day, sum(quantity) AS units FROM categorised WHERE order_day IS NOT NULL GROUP BY ALL
), calendar AS (
  SELECT unnest(generate_series(min(order_day) + 35, max(order_day), INTERVAL 1 DAY))::DATE AS checked FROM daily
), compared AS (
  SELECT names.category, checked AS order_day,
    (max(coalesce(daily.units, 0)) FILTER (back = 0))::BIGINT AS units,
    (median(coalesce(daily.units, 0)) FILTER (back > 0))::BIGINT AS expected_units
  FROM (SELECT DISTINCT category FROM daily) AS names
  JOIN (SELECT checked, unnest([0, 7, 14, 21, 28, 35]) AS back FROM calendar) ON true
  LEFT JOIN daily ON daily.category IS NOT DISTINCT FROM names.category AND daily.order_day = checked - back
  GROUP BY names.category, checked
)
SELECT *, CASE WHEN units > expected_units THEN 'high' ELSE 'low' END AS direction
FROM compared
WHERE abs(units - expected_units) >= 10 AND (units >= 2 * expected_units OR 2 * units <= expected_units)
