WITH v AS (
  SELECT *, lag(pageview_url) OVER s AS from_url, last_value(pageview_url) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_url
  FROM (SELECT DISTINCT * FROM website_pageviews) WINDOW s AS (PARTITION BY website_session_id ORDER BY website_pageview_id)),
c AS (
  SELECT * FROM v WHERE pageview_url = '/cart'
  QUALIFY row_number() OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) = 1)
SELECT s.website_session_id, s.user_id, c.created_at AS cart_at, c.from_url, c.last_url
FROM website_sessions s JOIN c USING (website_session_id)
WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.website_session_id = s.website_session_id)
  AND NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.user_id = s.user_id AND o.created_at >= c.created_at)
