WITH o AS (SELECT DISTINCT order_id, user_id, created_at, price_usd FROM store_orders),
t AS (
  SELECT o.order_id, max_by(s, (s.created_at, s.website_session_id)) AS s
  FROM o JOIN website_sessions s ON s.user_id = o.user_id AND s.created_at <= o.created_at AND s.utm_source IS NOT NULL
  GROUP BY o.order_id)
SELECT o.order_id, o.created_at AS order_at, o.price_usd,
  t.s.website_session_id AS paid_session_id, t.s.created_at AS paid_at, t.s.utm_source AS utm_source, t.s.utm_campaign AS utm_campaign
FROM o LEFT JOIN t USING (order_id)
