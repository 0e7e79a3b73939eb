SELECT * FROM pizza_sales WHERE pizza_name IN ('cali_ckn', 'ember_house') AND order_date = '2015-01-04'
