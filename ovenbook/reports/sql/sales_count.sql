SELECT count(*) AS row_count FROM pizza_sales
