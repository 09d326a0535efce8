-- Distinct views and viewing sessions per calendar day and URL as stored.
SELECT CAST(created_at AS DATE) AS day, pageview_url, COUNT(DISTINCT website_pageview_id) AS views,
  COUNT(DISTINCT website_session_id) AS sessions
FROM website_pageviews GROUP BY 1, 2
