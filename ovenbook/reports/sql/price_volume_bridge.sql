WITH monthly AS (
  SELECT pizza_name, date_trunc('month', order_day) AS starts, sum(quantity) AS units,
    sum(quantity * cents) AS earned
  FROM sold WHERE pizza_name IS NOT NULL AND isfinite(price) AND order_day IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT pizza_name, starts, coalesce(this.units, 0) AS u, coalesce(earlier.units, 0) AS u0,
    coalesce(this.earned, 0) AS r, coalesce(earlier.earned, 0) AS r0,
    CASE WHEN u0 = 0 THEN r ELSE sign((u - u0) * r0) * ((2 * abs((u - u0) * r0) + u0) // (2 * u0)) END AS volume
  FROM monthly AS this
  FULL JOIN (SELECT * REPLACE (starts + INTERVAL 1 MONTH AS starts) FROM monthly) AS earlier
    USING (pizza_name, starts)
)
SELECT pizza_name, strftime(starts, '%Y-%m') AS order_month,
  CASE WHEN u0 = 0 THEN 'new' WHEN u = 0 THEN 'gone' ELSE 'kept' END AS status,
  (r - r0) / 100 AS revenue_change, volume / 100 AS volume_effect, (r - r0 - volume) / 100 AS price_effect
FROM pairs WHERE starts > (SELECT min(starts) FROM monthly) AND starts <= (SELECT max(starts) FROM monthly)
