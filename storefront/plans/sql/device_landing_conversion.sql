-- Sessions, orders and conversion of the landing-page test per device type and landing page.
SELECT s.device_type, l.landing_page, COUNT(DISTINCT l.website_session_id) AS count_of_sessions,
  COUNT(DISTINCT o.order_id) AS count_of_orders,
  CAST(COUNT(DISTINCT o.order_id) AS DOUBLE) / NULLIF(COUNT(DISTINCT l.website_session_id), 0) AS cvr
FROM (SELECT DISTINCT f.website_session_id, v.pageview_url AS landing_page
  FROM (SELECT v.website_session_id, MIN(v.website_pageview_id) AS min_pv_id
  FROM website_pageviews v JOIN website_sessions s ON s.website_session_id = v.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-07-28' AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
    AND v.website_pageview_id >= (SELECT MIN(website_pageview_id) FROM website_pageviews WHERE pageview_url = '/lander-1')
  GROUP BY v.website_session_id) f JOIN website_pageviews v ON v.website_pageview_id = f.min_pv_id
  WHERE v.pageview_url IN ('/home', '/lander-1')) l
JOIN (SELECT DISTINCT website_session_id, device_type FROM website_sessions
  WHERE created_at < TIMESTAMP '2012-07-28' AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand') s
  ON s.website_session_id = l.website_session_id
LEFT JOIN (SELECT DISTINCT website_session_id, order_id FROM store_orders) o ON o.website_session_id = l.website_session_id
GROUP BY s.device_type, l.landing_page ORDER BY s.device_type NULLS FIRST, l.landing_page
