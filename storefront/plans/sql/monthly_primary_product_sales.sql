-- Monthly orders, revenue and margin per primary product.
SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS months, primary_product_id, COUNT(*) AS orders,
  CAST(SUM(price_usd) AS DECIMAL(22,2)) AS revenue, CAST(SUM(price_usd - cogs_usd) AS DECIMAL(23,2)) AS margin
FROM (SELECT DISTINCT * FROM store_orders) o GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
