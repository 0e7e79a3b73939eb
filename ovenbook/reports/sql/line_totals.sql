SELECT *, quantity * price AS total_price FROM pizza_sales
