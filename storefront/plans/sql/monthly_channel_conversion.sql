-- Monthly conversion rate of five marketing channels.
SELECT CAST(year(s.created_at) AS INTEGER) AS yr, CAST(month(s.created_at) AS INTEGER) AS months,
  CAST(COUNT(DISTINCT CASE WHEN s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' THEN o.order_id END) AS DOUBLE) / NULLIF(COUNT(DISTINCT CASE WHEN s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' THEN s.website_session_id END), 0) AS gsearch_nonbrand_cvr,
  CAST(COUNT(DISTINCT CASE WHEN s.utm_source = 'bsearch' AND s.utm_campaign = 'nonbrand' THEN o.order_id END) AS DOUBLE) / NULLIF(COUNT(DISTINCT CASE WHEN s.utm_source = 'bsearch' AND s.utm_campaign = 'nonbrand' THEN s.website_session_id END), 0) AS bsearch_nonbrand_cvr,
  CAST(COUNT(DISTINCT CASE WHEN s.utm_campaign = 'brand' THEN o.order_id END) AS DOUBLE) / NULLIF(COUNT(DISTINCT CASE WHEN s.utm_campaign = 'brand' THEN s.website_session_id END), 0) AS brand_cvr,
  CAST(COUNT(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NOT NULL THEN o.order_id END) AS DOUBLE) / NULLIF(COUNT(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NOT NULL THEN s.website_session_id END), 0) AS organic_cvr,
  CAST(COUNT(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN o.order_id END) AS DOUBLE) / NULLIF(COUNT(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN s.website_session_id END), 0) AS direct_type_in_cvr
FROM website_sessions s LEFT JOIN (SELECT DISTINCT * FROM store_orders) o ON o.website_session_id = s.website_session_id GROUP BY 1, 2 ORDER BY 1, 2
