WITH s AS (SELECT user_id, min(created_at) AS start FROM website_sessions GROUP BY user_id),
o AS (SELECT s.user_id, min(o.created_at) AS first_order FROM s JOIN store_orders o ON o.user_id = s.user_id AND o.created_at >= s.start GROUP BY s.user_id),
w AS (SELECT greatest((SELECT max(created_at) FROM website_sessions), (SELECT max(created_at) FROM store_orders)) AS last_at),
d AS (
  SELECT CAST(date_sub('day', start, coalesce(first_order, last_at)) AS INTEGER) AS days, count(first_order) AS first_orders, count(*) - count(first_order) AS undecided
  FROM s LEFT JOIN o USING (user_id), w GROUP BY 1),
r AS (SELECT *, CAST(sum(first_orders + undecided) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk FROM d)
SELECT days, at_risk, first_orders, undecided, 1 - product(1 - first_orders / at_risk) OVER (ORDER BY days) AS ordered_share FROM r
