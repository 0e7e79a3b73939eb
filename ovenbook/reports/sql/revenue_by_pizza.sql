SELECT pizza_name, sum(total_price) AS total_revenue FROM enriched GROUP BY pizza_name
