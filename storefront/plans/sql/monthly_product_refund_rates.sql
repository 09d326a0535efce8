WITH r AS (SELECT DISTINCT * FROM order_item_refunds),
l AS (
  SELECT *, (SELECT sum(refund_amount_usd) FROM r WHERE r.order_item_id = i.order_item_id) AS back,
    order_item_id IN (SELECT order_item_id FROM r) AS hit
  FROM (SELECT DISTINCT * FROM order_items) i)
SELECT year(created_at) AS yr, month(created_at) AS months, product_id, count(*) AS items_sold,
  count(*) FILTER (hit) AS items_refunded, count(*) FILTER (hit) / count(*) AS refund_rate,
  sum(price_usd) AS revenue, sum(back) AS refunded_usd
FROM l GROUP BY ALL ORDER BY yr, months, product_id
