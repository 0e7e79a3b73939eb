SELECT order_id, order_date, order_time, pizza_name, quantity, price, upload_id FROM current_uploads
UNION ALL
SELECT *, NULL FROM pizza_sales ANTI JOIN sales_uploads USING (order_id)
