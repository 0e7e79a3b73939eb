WITH listed AS (
  SELECT *, date_trunc('month', min(order_day) OVER (PARTITION BY pizza_name)) AS launch,
    date_diff('month', launch, order_day) AS age_months
  FROM sold SEMI JOIN pizza_categories USING (pizza_name) WHERE order_day IS NOT NULL
), ages AS (
  SELECT launch, count(DISTINCT pizza_name) AS cohort_size,
    unnest(generate_series(0, date_diff('month', launch, (SELECT max(order_day) FROM listed)))) AS age_months
  FROM listed GROUP BY launch
)
SELECT strftime(launch, '%Y-%m') AS launch_month, age_months::INT AS age_months, cohort_size,
  count(DISTINCT pizza_name) AS active_pizzas, coalesce(sum(quantity), 0)::BIGINT AS units,
  coalesce(sum(total_price), 0) AS revenue
FROM ages LEFT JOIN listed USING (launch, age_months) GROUP BY 1, 2, 3
