-- Top ten variants per shop by 120-day units, titled from the latest snapshot.
WITH facts AS (
  SELECT o.shop_domain, i.order_id, i.variant_id, i.quantity, o.created_at
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
),
units AS (
  SELECT shop_domain, variant_id, CAST(SUM(quantity) AS BIGINT) AS qty_sold
  FROM facts WHERE created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 120 DAY GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY shop_domain ORDER BY qty_sold DESC, variant_id) AS INTEGER) AS rank
  FROM units
),
latest AS (
  SELECT DISTINCT ON (shop_domain, variant_id) * FROM variant_snapshots
  ORDER BY shop_domain, variant_id, captured_at DESC NULLS FIRST, id DESC
)
SELECT r.shop_domain, r.rank, r.variant_id, r.qty_sold, l.product_title, l.variant_title
FROM ranked r LEFT JOIN latest l USING (shop_domain, variant_id)
WHERE r.rank <= 10
