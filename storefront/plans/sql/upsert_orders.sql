-- Every distinct order once (resent rows are identical copies).
SELECT DISTINCT * FROM store_orders
