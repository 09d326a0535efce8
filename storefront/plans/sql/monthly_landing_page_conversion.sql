-- Per month and landing page (URL of the lowest view id): sessions, orders and conversion.
WITH firsts AS (
  SELECT website_session_id, MIN(website_pageview_id) AS pv FROM website_pageviews GROUP BY 1),
landing AS (
  SELECT DISTINCT f.website_session_id, v.pageview_url AS landing_page
  FROM firsts f JOIN website_pageviews v ON v.website_pageview_id = f.pv)
SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS months, l.landing_page,
  COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
  CAST(COUNT(DISTINCT o.order_id) AS DOUBLE) / NULLIF(COUNT(DISTINCT s.website_session_id), 0) AS cvr
FROM website_sessions s JOIN landing l ON l.website_session_id = s.website_session_id
LEFT JOIN (SELECT DISTINCT website_session_id, order_id FROM store_orders) o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
