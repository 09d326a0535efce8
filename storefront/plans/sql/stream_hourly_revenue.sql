-- Distinct orders and their revenue per clock hour of order time.
SELECT date_trunc('hour', created_at) AS window_start, date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
  COUNT(*) AS orders, CAST(SUM(price_usd) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT order_id, created_at, price_usd FROM store_orders) o GROUP BY 1, 2
