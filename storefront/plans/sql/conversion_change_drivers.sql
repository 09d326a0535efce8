WITH f AS (
  SELECT s.website_session_id AS id, date_trunc('quarter', s.created_at) AS q,
    CASE WHEN utm_source = 'gsearch' AND utm_campaign = 'nonbrand' THEN 'gsearch_nonbrand'
      WHEN utm_source = 'bsearch' AND utm_campaign = 'nonbrand' THEN 'bsearch_nonbrand'
      WHEN utm_campaign = 'brand' THEN 'brand'
      WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 'organic'
      WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in' ELSE 'other' END AS channel, o.order_id
  FROM website_sessions s LEFT JOIN store_orders o USING (website_session_id)),
c AS (SELECT q, channel, count(DISTINCT id) AS n, count(DISTINCT order_id) AS k FROM f GROUP BY ALL),
a AS (SELECT q, sum(n) AS n, sum(k) / sum(n) AS rate, lag(q) OVER (ORDER BY q) AS before FROM c GROUP BY q),
p AS (
  SELECT a.q, h.channel, coalesce(c1.n, 0) AS sessions, coalesce(c1.k, 0) AS orders,
    coalesce(c1.n, 0) / a.n AS s1, coalesce(c0.n, 0) / b.n AS s0,
    coalesce(c1.k / c1.n, c0.k / c0.n) AS r1, coalesce(c0.k / c0.n, c1.k / c1.n) AS r0, a.rate AS t1, b.rate AS t0
  FROM a JOIN a b ON b.q = a.before CROSS JOIN (SELECT DISTINCT channel FROM c) h
  LEFT JOIN c c1 ON c1.q = a.q AND c1.channel = h.channel LEFT JOIN c c0 ON c0.q = b.q AND c0.channel = h.channel)
SELECT CAST(year(q) AS INTEGER) AS yr, CAST(quarter(q) AS INTEGER) AS quarter, channel, sessions, orders,
  (r1 - r0) * (s0 + s1) / 2 AS rate_effect, (s1 - s0) * (r0 + r1 - t0 - t1) / 2 AS mix_effect
FROM p WHERE r1 IS NOT NULL
