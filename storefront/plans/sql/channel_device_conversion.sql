-- Sessions, orders, revenue and rates per source, campaign and device.
SELECT s.utm_source, s.utm_campaign, s.device_type,
  COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
  CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS revenue,
  CAST(COUNT(DISTINCT o.order_id) AS DOUBLE) / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS conv_rate,
  CAST(SUM(o.price_usd) AS DOUBLE) / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS revenue_per_session
FROM website_sessions s LEFT JOIN (SELECT DISTINCT * FROM store_orders) o ON o.website_session_id = s.website_session_id GROUP BY 1, 2, 3
