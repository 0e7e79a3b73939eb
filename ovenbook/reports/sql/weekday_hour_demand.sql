WITH timed AS (SELECT *, hour(moment) AS order_hour FROM sold WHERE moment IS NOT NULL),
week AS (SELECT (slot // 24 + 1)::INT AS day_of_week, (slot % 24)::INT AS order_hour FROM range(168) AS slots(slot)),
traded AS (SELECT day_of_week, count(DISTINCT order_day) AS dates FROM timed GROUP BY ALL)
SELECT day_of_week, order_hour, count(quantity) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
  coalesce(sum(total_price), 0) AS revenue, coalesce(max(dates), 0) AS trading_days,
  coalesce(sum(quantity) / max(dates), 0) AS units_per_day
FROM week LEFT JOIN timed USING (day_of_week, order_hour) LEFT JOIN traded USING (day_of_week)
GROUP BY ALL
