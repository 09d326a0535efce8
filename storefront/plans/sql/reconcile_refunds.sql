WITH o AS (SELECT DISTINCT * FROM store_orders),
l AS (SELECT DISTINCT i.order_item_id, i.order_id, i.price_usd FROM order_items i JOIN o USING (order_id)),
r AS (
  SELECT l.order_id, l.order_item_id, sum(f.refund_amount_usd) AS paid
  FROM (SELECT DISTINCT * FROM order_item_refunds WHERE refund_amount_usd > 0) f JOIN l USING (order_item_id)
  GROUP BY ALL HAVING sum(f.refund_amount_usd) <= any_value(l.price_usd))
SELECT o.order_id, o.created_at AS order_at, o.price_usd AS gross_usd,
  coalesce((SELECT sum(paid) FROM r WHERE r.order_id = o.order_id), 0) AS refunded_usd,
  o.price_usd - coalesce((SELECT sum(paid) FROM r WHERE r.order_id = o.order_id), 0) AS net_usd
FROM o
