WITH s AS (
  SELECT user_id, count(DISTINCT website_session_id) AS sessions, max(created_at) AS last_seen_at,
    min_by(f, (created_at, website_session_id)) AS f
  FROM (SELECT *, {'at': created_at, 'source': utm_source, 'campaign': utm_campaign} AS f FROM website_sessions) GROUP BY user_id),
o AS (SELECT DISTINCT order_id, user_id, created_at, price_usd FROM store_orders),
i AS (SELECT DISTINCT * FROM order_items),
r AS (
  SELECT i.order_id, sum(paid) AS paid
  FROM (SELECT order_item_id, sum(refund_amount_usd) AS paid FROM (SELECT DISTINCT * FROM order_item_refunds WHERE refund_amount_usd > 0) GROUP BY 1) f
  JOIN i USING (order_item_id) WHERE paid <= price_usd GROUP BY 1),
b AS (
  SELECT user_id, count(*) AS orders, min(created_at) AS first_order_at, max(created_at) AS last_order_at,
    sum(price_usd) AS gross_usd, sum(price_usd - coalesce(paid, 0)) AS net_usd
  FROM o LEFT JOIN r USING (order_id) GROUP BY user_id),
p AS (SELECT user_id, count(DISTINCT product_id) AS products FROM o JOIN i USING (order_id) GROUP BY user_id)
SELECT user_id, coalesce(sessions, 0) AS sessions, f['at'] AS first_seen_at, f['source'] AS first_source, f['campaign'] AS first_campaign, last_seen_at,
  coalesce(orders, 0) AS orders, first_order_at, last_order_at, coalesce(products, 0) AS products,
  coalesce(gross_usd, 0) AS gross_usd, coalesce(net_usd, 0) AS net_usd
FROM s FULL JOIN b USING (user_id) LEFT JOIN p USING (user_id)
