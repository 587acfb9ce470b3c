-- Latest stock beside 120-day units and all-time last sale.
WITH facts AS (
  SELECT o.shop_domain, i.order_id, i.variant_id, i.quantity, o.created_at
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
),
latest AS (
  SELECT DISTINCT ON (shop_domain, variant_id) * FROM variant_snapshots
  ORDER BY shop_domain, variant_id, captured_at DESC NULLS FIRST, id DESC
),
act AS (
  SELECT shop_domain, variant_id,
         SUM(CASE WHEN created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 120 DAY THEN quantity END) AS qty,
         MAX(created_at) AS last_sold_at
  FROM facts GROUP BY ALL
)
SELECT l.shop_domain, l.variant_id, l.inventory_quantity AS stock, l.captured_at,
       CAST(COALESCE(a.qty, 0) AS BIGINT) AS qty_sold_window, a.last_sold_at
FROM latest l LEFT JOIN act a USING (shop_domain, variant_id)
