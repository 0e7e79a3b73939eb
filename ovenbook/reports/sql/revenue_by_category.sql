SELECT category, sum(total_price) AS total_revenue FROM enriched GROUP BY category
