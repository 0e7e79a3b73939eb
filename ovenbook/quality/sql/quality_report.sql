WITH conflicts AS (
  SELECT order_id FROM pizza_sales GROUP BY order_id
  HAVING count(DISTINCT order_date) > 1 OR count(DISTINCT order_time) > 1
), counts AS (
  SELECT count(*) AS total_lines,
    count(*) - count(order_id) AS no_order_id,
    count(*) - count(pizza_name) AS no_pizza_name,
    count(*) - count(order_day) AS bad_date,
    count(*) - count(time_of_day) AS bad_time,
    count(*) FILTER (quantity IS NULL OR quantity <= 0) AS bad_quantity,
    count(*) FILTER (price IS NULL OR NOT isfinite(price) OR price <= 0) AS bad_price,
    count(pizza_name) - count(*) FILTER (pizza_name IN (SELECT pizza_name FROM pizza_categories)) AS no_category,
    count(pizza_name) - count(*) FILTER (pizza_name IN (SELECT pizza_name FROM pizza_ingredients))
      AS no_ingredients,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pizza_sales)) AS repeated_row,
    count(*) FILTER (order_id IN (SELECT order_id FROM conflicts)) AS order_conflict
  FROM sales
)
SELECT rule_name, failing_lines, total_lines
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_lines) INTO NAME rule_name VALUE failing_lines)
