SELECT order_id, order_date, order_time, pizza_name, quantity, price, day_of_week FROM sales
