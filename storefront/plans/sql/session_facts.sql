-- One row per session with its distinct orders and their revenue.
SELECT s.website_session_id, s.created_at, s.utm_source, s.utm_campaign, s.http_referer, s.device_type,
  COUNT(o.order_id) AS n_orders, CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS revenue
FROM website_sessions s
LEFT JOIN (SELECT DISTINCT order_id, website_session_id, price_usd FROM store_orders) o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2, 3, 4, 5, 6
