SELECT order_id, pizza_name AS item, quantity AS units, price AS unit_price FROM pizza_sales
