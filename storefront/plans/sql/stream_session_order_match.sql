-- Orders placed within one day of their session's start, with whole minutes to order.
SELECT DISTINCT s.website_session_id, o.order_id, s.created_at AS session_at, o.created_at AS order_at,
  CAST(floor((epoch_us(o.created_at) - epoch_us(s.created_at)) / 60000000) AS BIGINT) AS minutes_to_order
FROM website_sessions s JOIN store_orders o ON o.website_session_id = s.website_session_id
WHERE o.created_at >= s.created_at AND o.created_at <= s.created_at + INTERVAL 1 DAY
