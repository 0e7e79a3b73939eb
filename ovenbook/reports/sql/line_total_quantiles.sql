WITH sorted AS (
  SELECT category, count(*) AS line_count, list(total_price ORDER BY total_price) AS totals
  FROM categorised WHERE isfinite(price) GROUP BY category
)
SELECT category, percentile, line_count, totals[(percentile * line_count + 99) // 100] AS line_total
FROM (SELECT *, unnest([25, 50, 75, 95, 99]) AS percentile FROM sorted)
