SELECT coalesce(order_month, 'undated') AS order_month, count(*) AS line_count, min(order_day) AS first_day,
  max(order_day) AS last_day, coalesce(sum(quantity), 0)::BIGINT AS units,
  count(*) FILTER (order_day BETWEEN '2015-01-01' AND '2015-01-08') AS period_lines
FROM sales GROUP BY 1
