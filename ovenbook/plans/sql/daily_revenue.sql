SELECT order_day, pizza_name, count(*) AS line_count, sum(quantity)::BIGINT AS units,
  coalesce(sum(total_price), 0) AS revenue
FROM (SELECT * FROM current_uploads UNION ALL BY NAME SELECT * FROM sales ANTI JOIN sales_uploads USING (order_id))
WHERE quantity > 0 AND order_day IS NOT NULL
GROUP BY ALL
