-- Per month and repeat flag: sessions, orders, revenue, conversion and revenue per session.
SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS months, s.is_repeat_session,
  COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
  CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS revenue,
  CAST(COUNT(DISTINCT o.order_id) AS DOUBLE) / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS conv_rate,
  CAST(SUM(o.price_usd) AS DOUBLE) / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS revenue_per_session
FROM website_sessions s
LEFT JOIN (SELECT DISTINCT order_id, website_session_id, price_usd FROM store_orders) o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
