WITH u AS (
  SELECT user_id, date_trunc('month', created_at) AS won, utm_source FROM website_sessions
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) = 1),
e AS (
  SELECT user_id, created_at, NULL AS order_id, NULL AS price_usd FROM website_sessions
  UNION ALL SELECT user_id, created_at, order_id, price_usd FROM (SELECT DISTINCT * FROM store_orders)),
m AS (
  SELECT won, utm_source, datediff('month', won, created_at) AS months_since,
    count(DISTINCT user_id) FILTER (order_id IS NULL) AS active, count(order_id) AS orders, sum(price_usd) AS revenue
  FROM e JOIN u USING (user_id) WHERE created_at >= won GROUP BY ALL),
n AS (SELECT won, utm_source, count(*) AS visitors FROM u GROUP BY ALL)
SELECT year(m.won) AS cohort_yr, month(m.won) AS cohort_months, m.utm_source, months_since, visitors,
  active AS active_visitors, orders, revenue,
  (sum(revenue) OVER (PARTITION BY m.won, m.utm_source ORDER BY months_since))::DOUBLE / visitors AS revenue_per_visitor
FROM m JOIN n ON m.won = n.won AND m.utm_source IS NOT DISTINCT FROM n.utm_source
