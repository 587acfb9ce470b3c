-- Display texts for the default slow movers.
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
),
movers AS (
  SELECT l.*, a.last_sold_at, COALESCE(a.qty, 0) AS qty,
    CAST(trunc((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(a.last_sold_at)) / 86400000000.0) AS INTEGER) AS days,
    COALESCE(CAST(l.price AS DOUBLE), 0.0) * 0.95 AS x
  FROM latest l LEFT JOIN act a USING (shop_domain, variant_id)
  WHERE l.inventory_quantity >= 20 AND COALESCE(a.qty, 0) <= 1
)
SELECT shop_domain, variant_id,
  COALESCE(product_title, 'Unknown Product') AS product_label,
  COALESCE(variant_title, '') AS variant_label,
  CASE WHEN days IS NULL THEN 'Never' ELSE CAST(days AS VARCHAR) || ' days ago' END AS sold_label,
  '$' || printf('%.2f', COALESCE(price, 0)) AS price_label,
  '$' || printf('%.2f', CASE WHEN floor(x * 8) = x * 8 THEN round(x, 2) ELSE CAST(printf('%.2f', x) AS DOUBLE) END) AS suggested_label
FROM movers WHERE last_sold_at IS NULL OR days >= 60
