WITH daily AS (
  SELECT order_day, category, count(*) AS lines
  FROM sales LEFT JOIN pizza_categories USING (pizza_name) GROUP BY ALL
)
SELECT request_id, category, sum(lines)::BIGINT AS total_orders,
  row_number() OVER (PARTITION BY request_id ORDER BY sum(lines) DESC, category NULLS LAST)::INT AS place
FROM question_requests JOIN daily ON order_day BETWEEN start_date AND end_date
WHERE question = 'category_ranking'
GROUP BY request_id, category
