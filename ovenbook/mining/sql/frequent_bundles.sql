WITH RECURSIVE limits AS MATERIALIZED (
  SELECT count(DISTINCT order_id) AS baskets, greatest(5, (baskets + 1999) // 2000) AS needed FROM basket
), contained(order_id, pizza_names) AS (
  SELECT order_id, [pizza_name] FROM basket
  QUALIFY count(*) OVER (PARTITION BY pizza_name) >= (SELECT needed FROM limits)
  UNION ALL
  SELECT order_id, list_append(pizza_names, pizza_name) FROM contained JOIN basket USING (order_id)
  WHERE pizza_name > pizza_names[-1]
  QUALIFY count(*) OVER (PARTITION BY pizza_names, pizza_name) >= (SELECT needed FROM limits)
)
SELECT pizza_names, len(pizza_names)::INT AS bundle_size, count(*) AS order_count,
  count(*) / (SELECT baskets FROM limits) AS support
FROM contained WHERE len(pizza_names) > 1 GROUP BY pizza_names
