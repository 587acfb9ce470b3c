-- Stored orders per registered shop, all-time and in the last 30 days.
SELECT s.shop_domain,
  CAST((SELECT count(*) FROM shop_orders o WHERE o.shop_domain = s.shop_domain) AS BIGINT) AS orders_total,
  CAST((SELECT count(*) FROM shop_orders o WHERE o.shop_domain = s.shop_domain
        AND o.created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 DAY) AS BIGINT) AS orders_recent
FROM (SELECT DISTINCT shop_domain FROM shops) s
