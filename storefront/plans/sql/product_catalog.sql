-- The product table as stored.
SELECT product_id, created_at, product_name FROM products
