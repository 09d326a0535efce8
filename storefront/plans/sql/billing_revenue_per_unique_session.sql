-- Revenue per billing session per version, each session's orders counted once.
WITH sv AS (SELECT DISTINCT pageview_url AS billing_version, website_session_id FROM (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews
   WHERE pageview_url IN ('/billing', '/billing-2')
     AND created_at > TIMESTAMP '2012-09-10' AND created_at < TIMESTAMP '2012-11-10') v)
SELECT sv.billing_version, COUNT(DISTINCT sv.website_session_id) AS sessions,
  CAST(SUM(o.price_usd) AS DOUBLE) / NULLIF(COUNT(DISTINCT sv.website_session_id), 0) AS revenue_per_billing_seen
FROM sv LEFT JOIN (SELECT DISTINCT order_id, website_session_id, price_usd FROM store_orders) o ON o.website_session_id = sv.website_session_id
GROUP BY 1
