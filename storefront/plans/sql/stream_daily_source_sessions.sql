-- Distinct sessions per calendar day and paid source.
SELECT CAST(created_at AS DATE) AS day, utm_source, COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions GROUP BY 1, 2
