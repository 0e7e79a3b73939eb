WITH named AS (SELECT * FROM sold WHERE pizza_name IS NOT NULL AND order_day IS NOT NULL),
prices AS (
  SELECT pizza_name, order_day, ln(price) AS x FROM named WHERE quantity = 1 AND isfinite(price) AND price > 0
  GROUP BY pizza_name, order_day, price
  QUALIFY row_number() OVER (PARTITION BY pizza_name, order_day ORDER BY count(*) DESC, price) = 1
), shares AS (
  SELECT pizza_name, order_day, ln(sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY order_day)) AS y
  FROM named GROUP BY pizza_name, order_day
)
SELECT pizza_name, count(*) AS point_count, regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept
FROM prices JOIN shares USING (pizza_name, order_day)
GROUP BY pizza_name HAVING count(*) >= 20 AND min(x) < max(x)
