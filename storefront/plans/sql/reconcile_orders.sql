WITH o AS (SELECT DISTINCT * FROM store_orders), i AS (SELECT DISTINCT * FROM order_items),
l AS (
  SELECT order_id, count(*) AS lines, sum(price_usd) AS lines_usd, sum(cogs_usd) AS lines_cogs,
    count(*) FILTER (is_primary_item = 1) AS primaries, min(product_id) FILTER (is_primary_item = 1) AS main_product
  FROM i GROUP BY order_id)
SELECT order_id, o.price_usd AS order_usd, lines_usd, o.cogs_usd AS order_cogs, lines_cogs, coalesce(lines, 0) AS lines,
  concat_ws(',',
    CASE WHEN o.created_at IS NULL THEN 'no_order' END,
    CASE WHEN lines IS NULL THEN 'no_lines' END,
    CASE WHEN o.price_usd <> lines_usd THEN 'price' END,
    CASE WHEN o.cogs_usd <> lines_cogs THEN 'cogs' END,
    CASE WHEN items_purchased <> lines THEN 'items' END,
    CASE WHEN o.created_at IS NOT NULL AND (primaries <> 1 OR main_product <> primary_product_id) THEN 'primary' END) AS faults
FROM o FULL JOIN l USING (order_id)
