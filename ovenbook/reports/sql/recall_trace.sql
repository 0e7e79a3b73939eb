SELECT order_id, coalesce(sum(quantity) FILTER (holds), 0)::BIGINT AS affected_units,
  coalesce(sum(quantity) FILTER (holds IS NULL), 0)::BIGINT AS uncertain_units,
  list_sort(list_distinct(list(CASE WHEN holds THEN pizza_name END))) AS affected_pizzas
FROM sold
LEFT JOIN (SELECT pizza_name, bool_or(ingredient = 'provolone') AS holds FROM recipe GROUP BY ALL) USING (pizza_name)
WHERE order_day BETWEEN '2015-01-01' AND '2015-01-08' AND holds IS DISTINCT FROM false
GROUP BY order_id
