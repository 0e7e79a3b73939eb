SELECT pizza_names, count(*) AS order_estimate
FROM (SELECT list(pizza_name ORDER BY pizza_name) AS pizza_names FROM basket GROUP BY order_id)
GROUP BY pizza_names QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
