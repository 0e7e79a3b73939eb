WITH calendar AS (
  SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day FROM sales
), daily AS (
  SELECT order_day, count(DISTINCT order_id) FILTER (quantity > 0) AS order_count,
    count(*) FILTER (quantity > 0) AS line_count,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS returned_units,
    coalesce(sum(total_price) FILTER (quantity > 0), 0) AS revenue
  FROM calendar LEFT JOIN sales USING (order_day) GROUP BY order_day
)
SELECT *, sum(revenue) OVER (PARTITION BY date_trunc('month', order_day) ORDER BY order_day) AS month_to_date
FROM daily
