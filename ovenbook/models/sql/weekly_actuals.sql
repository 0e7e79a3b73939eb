SELECT pizza_name, week_start,
  coalesce(sum(quantity) FILTER (order_day BETWEEN week_start AND week_start + 6), 0)::BIGINT AS actual_units,
  coalesce(sum(quantity) FILTER (order_day BETWEEN '2014-12-28' AND '2015-01-03'), 0)::BIGINT AS baseline_units
FROM (SELECT *, DATE '2015-01-04' + unnest([0, 7, 14, 21]) AS week_start FROM sold)
WHERE pizza_name IS NOT NULL GROUP BY pizza_name, week_start HAVING min(order_day) < '2015-01-04'
