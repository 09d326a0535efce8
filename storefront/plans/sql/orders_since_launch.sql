-- Orders placed after the fourth product's launch.
SELECT DISTINCT order_id, primary_product_id, created_at AS order_at FROM store_orders
WHERE created_at > TIMESTAMP '2014-12-05'
