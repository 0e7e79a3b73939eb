SELECT grouping(order_month) = 0 AS by_month, grouping(category) = 0 AS by_category,
  grouping(day_of_week) = 0 AS by_weekday, order_month, category, day_of_week,
  count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units, coalesce(sum(total_price), 0) AS revenue
FROM categorised GROUP BY CUBE (order_month, category, day_of_week) HAVING count(*) > 0
