-- Product ids present in any order line.
SELECT DISTINCT product_id FROM order_items
