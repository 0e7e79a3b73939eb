SELECT order_id, order_date, order_time, pizza_name, quantity, price FROM sales
WHERE order_day IS NULL OR order_day NOT BETWEEN '2015-01-01' AND '2015-01-08'
UNION ALL
SELECT * EXCLUDE (file_name, line_no) FROM exported WHERE regexp_full_match(order_date, '2015-01-0[1-8]')
