-- Key and reference violations in the shop tables.
SELECT 'duplicate_session_id' AS check_name, (SELECT COUNT(*) FROM (SELECT website_session_id FROM website_sessions GROUP BY 1 HAVING COUNT(*) > 1)) AS violations
UNION ALL SELECT 'duplicate_pageview_id', (SELECT COUNT(*) FROM (SELECT website_pageview_id FROM website_pageviews GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'duplicate_order_id', (SELECT COUNT(*) FROM (SELECT order_id FROM store_orders GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'duplicate_order_item_id', (SELECT COUNT(*) FROM (SELECT order_item_id FROM order_items GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'pageview_without_session', (SELECT COUNT(DISTINCT website_pageview_id) FROM website_pageviews v WHERE NOT EXISTS (SELECT 1 FROM website_sessions s WHERE s.website_session_id = v.website_session_id))
UNION ALL SELECT 'order_without_session', (SELECT COUNT(DISTINCT order_id) FROM store_orders o WHERE NOT EXISTS (SELECT 1 FROM website_sessions s WHERE s.website_session_id = o.website_session_id))
UNION ALL SELECT 'item_without_order', (SELECT COUNT(DISTINCT order_item_id) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = i.order_id))
UNION ALL SELECT 'item_unknown_product', (SELECT COUNT(DISTINCT order_item_id) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
UNION ALL SELECT 'order_unknown_product', (SELECT COUNT(DISTINCT order_id) FROM store_orders o WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.primary_product_id))
