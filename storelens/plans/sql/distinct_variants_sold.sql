-- Distinct variants sold per registered shop, in 120 days and ever.
WITH facts AS (
  SELECT o.shop_domain, i.order_id, i.variant_id, i.quantity, o.created_at
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
)
SELECT s.shop_domain,
  CAST((SELECT count(DISTINCT variant_id) FROM facts f WHERE f.shop_domain = s.shop_domain
        AND f.created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 120 DAY) AS BIGINT) AS variants_sold_window,
  CAST((SELECT count(DISTINCT variant_id) FROM facts f WHERE f.shop_domain = s.shop_domain) AS BIGINT) AS variants_sold_all_time
FROM (SELECT DISTINCT shop_domain FROM shops) s
