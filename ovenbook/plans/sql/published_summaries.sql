SELECT 'category_revenue' AS summary, category AS subject, sum(total_price) AS figure
FROM enriched GROUP BY category
UNION ALL
SELECT 'pizza_revenue', pizza_name, sum(total_price) FROM enriched GROUP BY pizza_name
UNION ALL
SELECT 'category_ranking', category, total_orders FROM period_ranking
