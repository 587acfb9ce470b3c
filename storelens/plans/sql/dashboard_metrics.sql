-- Per registered shop: stored orders, 120-day distinct variants sold, snapshot rows.
WITH facts AS (
  SELECT o.shop_domain, i.order_id, i.variant_id, i.quantity, o.created_at
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
)
SELECT s.shop_domain,
  CAST((SELECT count(*) FROM shop_orders o WHERE o.shop_domain = s.shop_domain) AS BIGINT) AS orders_in_db,
  CAST((SELECT count(DISTINCT variant_id) FROM facts f WHERE f.shop_domain = s.shop_domain
        AND f.created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 120 DAY) AS BIGINT) AS unique_variants_sold_window,
  CAST((SELECT count(*) FROM variant_snapshots v WHERE v.shop_domain = s.shop_domain) AS BIGINT) AS variant_snapshots_total
FROM (SELECT DISTINCT shop_domain FROM shops) s
