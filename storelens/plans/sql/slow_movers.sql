-- Slow movers with default thresholds, as_of 2026-07-01T00:00:00Z.
WITH facts AS (
  SELECT o.shop_domain, i.order_id, i.variant_id, i.quantity, o.created_at
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
),
latest AS (
  SELECT DISTINCT ON (shop_domain, variant_id) *
  FROM variant_snapshots
  ORDER BY shop_domain, variant_id, captured_at DESC NULLS FIRST, id DESC
),
act AS (
  SELECT shop_domain, variant_id,
         SUM(CASE WHEN created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 120 DAY THEN quantity END) AS qty,
         MAX(created_at) AS last_sold_at
  FROM facts GROUP BY ALL
),
joined AS (
  SELECT l.shop_domain, l.variant_id, l.product_id, l.price AS current_price, l.inventory_quantity AS stock,
         l.captured_at, a.last_sold_at,
         CAST(trunc((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(a.last_sold_at)) / 86400000000.0) AS INTEGER) AS days_since_last_sale,
         CAST(COALESCE(a.qty, 0) AS BIGINT) AS qty_sold_window,
         l.product_title, l.variant_title,
         COALESCE(CAST(l.price AS DOUBLE), 0.0) * (1.0 + (-5) / 100.0) AS x
  FROM latest l LEFT JOIN act a USING (shop_domain, variant_id)
)
SELECT shop_domain, variant_id, product_id, current_price, stock, captured_at, last_sold_at,
       days_since_last_sale, qty_sold_window, product_title, variant_title,
       'price_decrease' AS action_type, -5 AS discount_pct,
       CASE WHEN floor(x * 8) = x * 8 THEN round(x, 2) ELSE CAST(printf('%.2f', x) AS DOUBLE) END AS suggested_price
FROM joined
WHERE stock >= 20 AND qty_sold_window <= 1
  AND (last_sold_at IS NULL OR days_since_last_sale >= 60)
