WITH counted AS (SELECT *, count(*) OVER (PARTITION BY pizza_name) AS baskets FROM basket)
SELECT a.pizza_name AS pizza_a, b.pizza_name AS pizza_b, count(*) AS pair_orders,
  count(*) / a.baskets AS confidence_ab, count(*) / b.baskets AS confidence_ba,
  count(*) * (SELECT count(DISTINCT order_id) FROM basket) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.pizza_name < b.pizza_name
GROUP BY a.pizza_name, b.pizza_name, a.baskets, b.baskets HAVING count(*) >= 3
