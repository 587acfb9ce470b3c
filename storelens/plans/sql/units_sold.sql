-- Units per variant and shop over the last 120 days before 2026-07-01.
WITH facts AS (
  SELECT o.shop_domain, i.order_id, i.variant_id, i.quantity, o.created_at
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
)
SELECT shop_domain, variant_id, CAST(SUM(quantity) AS BIGINT) AS qty_sold
FROM facts WHERE created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 120 DAY
GROUP BY ALL
