-- Cohort sessions after the last /home session and before the cutoff.
SELECT COUNT(*) AS sessions FROM (SELECT * FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand' AND created_at < TIMESTAMP '2012-11-27'
    AND website_session_id > (SELECT MAX(s.website_session_id) AS last_session_id
FROM website_sessions s
WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' AND s.created_at < TIMESTAMP '2012-11-27'
  AND EXISTS (SELECT 1 FROM website_pageviews v WHERE v.website_session_id = s.website_session_id AND v.pageview_url = '/home'))) x
