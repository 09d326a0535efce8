WITH v AS (
  SELECT DISTINCT s.user_id, p.website_session_id, p.website_pageview_id, p.created_at
  FROM website_pageviews p JOIN (SELECT DISTINCT website_session_id, user_id FROM website_sessions) s USING (website_session_id)),
b AS (
  SELECT *, coalesce(created_at - lag(created_at) OVER u > INTERVAL 30 MINUTE, true) AS begins,
    count(*) OVER (PARTITION BY website_session_id) AS session_views
  FROM v WINDOW u AS (PARTITION BY user_id ORDER BY created_at, website_pageview_id)),
n AS (SELECT *, sum(begins::int) OVER (PARTITION BY user_id ORDER BY created_at, website_pageview_id) AS visit FROM b)
SELECT user_id, min(created_at) AS visit_start, max(created_at) AS visit_end, count(*) AS views,
  count(DISTINCT website_session_id) AS stored_sessions,
  count(DISTINCT website_session_id) = 1 AND count(*) = min(session_views) AS matches
FROM n GROUP BY user_id, visit
