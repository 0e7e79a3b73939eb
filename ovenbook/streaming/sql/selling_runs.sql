WITH marked AS (
  SELECT *, moment > lag(moment) OVER (PARTITION BY pizza_name ORDER BY moment) + INTERVAL 120 MINUTES AS starts
  FROM uploads WHERE quantity > 0 AND pizza_name IS NOT NULL AND moment IS NOT NULL
)
SELECT pizza_name, min(moment) AS first_sale, max(moment) AS last_sale, count(DISTINCT order_id) AS order_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY pizza_name ORDER BY moment) AS run FROM marked)
GROUP BY pizza_name, run
