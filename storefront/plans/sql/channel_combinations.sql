-- Distinct attribution triples before the cutoff.
SELECT DISTINCT utm_source, utm_campaign, http_referer
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-11-27'
