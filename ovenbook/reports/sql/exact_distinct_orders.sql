SELECT period, category, count(DISTINCT order_id) AS order_count
FROM (SELECT *, unnest([order_month, 'all']) AS period FROM categorised)
WHERE order_id IS NOT NULL AND order_day IS NOT NULL GROUP BY ALL
