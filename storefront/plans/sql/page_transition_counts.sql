-- Page-to-next-page transitions within sessions over distinct views ordered by id.
WITH v AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews),
t AS (
  SELECT website_session_id, pageview_url AS from_url,
    LEAD(pageview_url) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS to_url,
    LEAD(website_pageview_id) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS next_id
  FROM v)
SELECT from_url, to_url, COUNT(*) AS transitions, COUNT(DISTINCT website_session_id) AS sessions
FROM t WHERE next_id IS NOT NULL GROUP BY 1, 2
