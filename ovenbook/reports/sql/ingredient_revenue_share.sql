SELECT ingredient, sum(coalesce(total_price, 0)) AS revenue_at_risk,
  sum(coalesce(total_price, 0) / coalesce(size, 1)) AS allocated_revenue
FROM sold LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY pizza_name) AS size FROM recipe) USING (pizza_name)
GROUP BY ingredient
