-- Quarterly conversion, revenue per order and revenue per session.
SELECT yr, quarter, conv_rate AS sessions_to_order_conv_rate, revenue_per_order, revenue_per_session
FROM (SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(quarter(s.created_at) AS INTEGER) AS quarter,
  COUNT(DISTINCT s.website_session_id) AS sessions,
  COUNT(DISTINCT o.order_id) AS orders,
  CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS revenue,
  CAST(COUNT(DISTINCT o.order_id) AS DOUBLE) / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS conv_rate,
  CAST(SUM(o.price_usd) AS DOUBLE) / NULLIF(COUNT(DISTINCT o.order_id), 0) AS revenue_per_order,
  CAST(SUM(o.price_usd) AS DOUBLE) / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS revenue_per_session
FROM website_sessions s LEFT JOIN (SELECT DISTINCT * FROM store_orders) o ON o.website_session_id = s.website_session_id GROUP BY 1, 2) x ORDER BY 1, 2
