SELECT DISTINCT * EXCLUDE (upload_id, received_at) FROM sales_uploads WHERE order_id IS NOT NULL
