WITH f AS (
  SELECT s.*, o.orders, o.revenue
  FROM website_sessions s LEFT JOIN (
    SELECT website_session_id, count(*) AS orders, sum(price_usd) AS revenue
    FROM (SELECT DISTINCT * FROM store_orders) GROUP BY 1) o USING (website_session_id))
SELECT concat_ws(',', CASE WHEN grouping(utm_source) = 0 THEN 'utm_source' END,
    CASE WHEN grouping(utm_campaign) = 0 THEN 'utm_campaign' END, CASE WHEN grouping(device_type) = 0 THEN 'device_type' END) AS cut_by,
  utm_source, utm_campaign, device_type, count(*) AS sessions, coalesce(sum(orders), 0) AS orders, sum(revenue) AS revenue
FROM f GROUP BY CUBE (utm_source, utm_campaign, device_type)
