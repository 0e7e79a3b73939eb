SELECT time_bucket(INTERVAL 15 MINUTES, moment) - to_minutes(back) AS window_start,
  window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT order_id) AS order_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM uploads)
WHERE quantity > 0 AND order_id IS NOT NULL AND received_at <= moment + INTERVAL 24 HOURS
GROUP BY 1
