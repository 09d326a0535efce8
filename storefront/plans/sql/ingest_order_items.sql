-- Clean order_items: one row per key whose rows are all copies; keys with conflicting rows and rows without key or time are left out.
WITH ok AS (SELECT DISTINCT * FROM order_items WHERE order_item_id IS NOT NULL AND created_at IS NOT NULL),
single AS (SELECT order_item_id FROM ok GROUP BY 1 HAVING COUNT(*) = 1)
SELECT ok.* FROM ok WHERE order_item_id IN (SELECT order_item_id FROM single)
