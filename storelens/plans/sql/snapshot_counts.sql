-- Snapshot rows per registered shop, all and strictly within the last two days.
SELECT s.shop_domain,
  CAST((SELECT count(*) FROM variant_snapshots v WHERE v.shop_domain = s.shop_domain) AS BIGINT) AS snapshots_total,
  CAST((SELECT count(*) FROM variant_snapshots v WHERE v.shop_domain = s.shop_domain
        AND v.captured_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 2 DAY) AS BIGINT) AS snapshots_recent
FROM (SELECT DISTINCT shop_domain FROM shops) s
