WITH t AS (
  SELECT p.product_id, s.website_session_id, s.created_at >= p.created_at AS later, o.order_id, o.price_usd,
    EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id AND i.product_id = p.product_id) AS has
  FROM products p
  JOIN website_sessions s ON s.created_at >= p.created_at - INTERVAL 30 DAY AND s.created_at < p.created_at + INTERVAL 30 DAY
  LEFT JOIN (SELECT DISTINCT * FROM store_orders) o USING (website_session_id)),
w AS (
  SELECT p.product_id, p.created_at AS launched_at,
    count(DISTINCT website_session_id) FILTER (NOT later) AS sb, count(DISTINCT website_session_id) FILTER (later) AS sa,
    count(order_id) FILTER (NOT later) AS ob, count(order_id) FILTER (later) AS oa, count(order_id) FILTER (later AND has) AS op,
    sum(price_usd) FILTER (NOT later) AS rb, sum(price_usd) FILTER (later) AS ra
  FROM products p LEFT JOIN t USING (product_id) GROUP BY ALL)
SELECT product_id, launched_at, sb AS sessions_before, sa AS sessions_after, ob AS orders_before, oa AS orders_after,
  op AS orders_with_product, ob / nullif(sb, 0) AS conv_rate_before, oa / nullif(sa, 0) AS conv_rate_after,
  rb::DOUBLE / nullif(sb, 0) AS revenue_per_session_before, ra::DOUBLE / nullif(sa, 0) AS revenue_per_session_after
FROM w
