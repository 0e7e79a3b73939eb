WITH arrivals AS (
  SELECT min(moment) AS ordered, min(received_at) AS arrived,
    floor((epoch_us(arrived) - epoch_us(ordered)) / 1e6)::BIGINT AS delay
  FROM uploads WHERE order_id IS NOT NULL AND moment IS NOT NULL GROUP BY order_id
)
SELECT ordered::DATE AS order_day, count(*) AS order_count,
  count(*) FILTER (arrived > ordered::DATE + INTERVAL 25 HOURS) AS missed_run,
  list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
  list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay, max(delay) AS max_delay
FROM arrivals GROUP BY 1
