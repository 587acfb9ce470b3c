-- Slow-mover counts and stock per shop for every dashboard preset combination.
WITH facts AS (
  SELECT o.shop_domain, i.order_id, i.variant_id, i.quantity, o.created_at
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
),
latest AS (
  SELECT DISTINCT ON (shop_domain, variant_id) * FROM variant_snapshots
  ORDER BY shop_domain, variant_id, captured_at DESC NULLS FIRST, id DESC
),
presets AS (
  SELECT w.window_days, m.min_stock, i.inactivity_days, x.max_sales
  FROM (VALUES (120), (180), (270), (365)) w(window_days), (VALUES (10), (20), (50)) m(min_stock),
       (VALUES (30), (60), (120)) i(inactivity_days), (VALUES (0), (1), (2), (5)) x(max_sales)
),
act AS (
  SELECT l.shop_domain, l.variant_id, l.inventory_quantity AS stock, p.*,
    COALESCE((SELECT SUM(quantity) FROM facts f WHERE f.shop_domain = l.shop_domain AND f.variant_id = l.variant_id
              AND f.created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - to_days(p.window_days)), 0) AS units,
    (SELECT MAX(created_at) FROM facts f WHERE f.shop_domain = l.shop_domain AND f.variant_id = l.variant_id) AS last_sold_at
  FROM latest l, presets p
),
flagged AS (
  SELECT *, stock >= min_stock AND units <= max_sales AND (last_sold_at IS NULL OR
    trunc((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last_sold_at)) / 86400000000.0) >= inactivity_days) AS ok
  FROM act
)
SELECT shop_domain, CAST(window_days AS INTEGER) AS window_days, CAST(min_stock AS INTEGER) AS min_stock,
  CAST(inactivity_days AS INTEGER) AS inactivity_days, CAST(max_sales AS INTEGER) AS max_sales,
  CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS slow_movers,
  CAST(COALESCE(SUM(stock) FILTER (WHERE ok), 0) AS BIGINT) AS stock_units
FROM flagged GROUP BY ALL
