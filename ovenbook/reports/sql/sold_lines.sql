SELECT * FROM pizza_sales WHERE quantity > 0
