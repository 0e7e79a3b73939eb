SELECT category, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
  coalesce(sum(total_price), 0) AS total_revenue
FROM current_uploads LEFT JOIN lowest_category USING (pizza_name) WHERE quantity > 0 GROUP BY category
