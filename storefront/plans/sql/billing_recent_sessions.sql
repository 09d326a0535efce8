-- Distinct sessions viewing a billing page in the recent month.
SELECT COUNT(DISTINCT website_session_id) AS billing_sessions FROM website_pageviews WHERE pageview_url IN ('/billing', '/billing-2')
  AND created_at BETWEEN TIMESTAMP '2012-10-27' AND TIMESTAMP '2012-11-27'
