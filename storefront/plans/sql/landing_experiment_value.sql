-- Conversion lift times later cohort sessions, in orders and revenue.
WITH conv AS (SELECT landing_page, COUNT(DISTINCT website_session_id) AS count_of_sessions,
  COUNT(DISTINCT order_id) AS count_of_orders,
  CAST(COUNT(DISTINCT order_id) AS DOUBLE) / NULLIF(COUNT(DISTINCT website_session_id), 0) AS cvr
FROM (SELECT l.website_session_id, l.landing_page, o.order_id
  FROM (SELECT DISTINCT f.website_session_id, v.pageview_url AS landing_page
  FROM (SELECT v.website_session_id, MIN(v.website_pageview_id) AS min_pv_id
  FROM website_pageviews v JOIN website_sessions s ON s.website_session_id = v.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-07-28' AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
    AND v.website_pageview_id >= (SELECT MIN(website_pageview_id) FROM website_pageviews WHERE pageview_url = '/lander-1')
  GROUP BY v.website_session_id) f JOIN website_pageviews v ON v.website_pageview_id = f.min_pv_id
  WHERE v.pageview_url IN ('/home', '/lander-1')) l LEFT JOIN (SELECT DISTINCT website_session_id, order_id FROM store_orders) o
    ON o.website_session_id = l.website_session_id) x GROUP BY landing_page),
lift AS (SELECT (SELECT cvr FROM conv WHERE landing_page = '/lander-1') - (SELECT cvr FROM conv WHERE landing_page = '/home') AS cvr_lift),
later AS (SELECT COUNT(*) AS sessions FROM (SELECT * FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand' AND created_at < TIMESTAMP '2012-11-27'
    AND website_session_id > (SELECT MAX(s.website_session_id) AS last_session_id
FROM website_sessions s
WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' AND s.created_at < TIMESTAMP '2012-11-27'
  AND EXISTS (SELECT 1 FROM website_pageviews v WHERE v.website_session_id = s.website_session_id AND v.pageview_url = '/home'))) x),
rev AS (
  SELECT CAST(SUM(o.price_usd) AS DOUBLE) / NULLIF(COUNT(*), 0) AS rpo
  FROM (SELECT DISTINCT order_id, website_session_id, price_usd FROM store_orders) o
  WHERE o.website_session_id IN (SELECT website_session_id FROM (SELECT * FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand' AND created_at < TIMESTAMP '2012-11-27'
    AND website_session_id > (SELECT MAX(s.website_session_id) AS last_session_id
FROM website_sessions s
WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' AND s.created_at < TIMESTAMP '2012-11-27'
  AND EXISTS (SELECT 1 FROM website_pageviews v WHERE v.website_session_id = s.website_session_id AND v.pageview_url = '/home'))) y))
SELECT lift.cvr_lift, later.sessions, lift.cvr_lift * later.sessions AS incremental_orders,
  lift.cvr_lift * later.sessions * rev.rpo AS incremental_revenue
FROM lift, later, rev
