WITH monthly AS (
  SELECT order_month, date_trunc('month', order_day) AS starts, category,
    coalesce(sum(quantity * cents), 0) AS cents
  FROM categorised WHERE order_day IS NOT NULL GROUP BY 1, 2, 3
)
SELECT this.order_month, this.category, this.cents / 100 AS revenue,
  this.cents / nullif(sum(this.cents) OVER (PARTITION BY this.order_month), 0) AS revenue_share,
  earlier.cents / 100 AS previous_revenue, this.cents / nullif(earlier.cents, 0) AS growth_ratio
FROM monthly AS this LEFT JOIN monthly AS earlier
  ON earlier.category IS NOT DISTINCT FROM this.category AND earlier.starts + INTERVAL 1 MONTH = this.starts
