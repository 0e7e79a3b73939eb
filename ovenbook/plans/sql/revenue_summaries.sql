SELECT 'category' AS summary_level, category AS group_name, sum(total_price) AS total_revenue
FROM enriched GROUP BY category
UNION ALL
SELECT 'pizza', pizza_name, sum(total_price) FROM enriched GROUP BY pizza_name
