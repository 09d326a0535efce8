WITH v AS (SELECT DISTINCT * FROM website_pageviews),
p AS (
  SELECT website_pageview_id, website_session_id, created_at,
    coalesce(nullif(regexp_replace(lower(trim(regexp_replace(pageview_url, '[?#].*$', '', 's'), ' ')), '/+$', ''), ''), '/') AS page
  FROM v QUALIFY count(*) OVER (PARTITION BY website_session_id) <= 100),
k AS (
  SELECT * FROM p
  QUALIFY page IS DISTINCT FROM lag(page) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id))
SELECT *, row_number() OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS view_number FROM k
