-- Per month and landing page: sessions, sessions with a single distinct view, bounce rate.
WITH v AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews),
per AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_id, COUNT(*) AS n_views FROM v GROUP BY 1),
landing AS (
  SELECT per.website_session_id, v.pageview_url AS landing_page, per.n_views
  FROM per JOIN v ON v.website_pageview_id = per.first_id)
SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS months, l.landing_page,
  COUNT(*) AS sessions, COUNT(*) FILTER (WHERE l.n_views = 1) AS bounced_sessions,
  CAST(COUNT(*) FILTER (WHERE l.n_views = 1) AS DOUBLE) / COUNT(*) AS bounce_rate
FROM website_sessions s JOIN landing l ON l.website_session_id = s.website_session_id
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
