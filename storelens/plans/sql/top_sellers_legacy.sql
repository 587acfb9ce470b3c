-- Top ten per shop over orders strictly after 60 days before 2026-07-01.
WITH facts AS (
  SELECT o.shop_domain, i.order_id, i.variant_id, i.quantity, o.created_at
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
),
units AS (
  SELECT shop_domain, variant_id, CAST(SUM(quantity) AS BIGINT) AS qty_sold
  FROM facts WHERE created_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 60 DAY GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY shop_domain ORDER BY qty_sold DESC, variant_id) AS INTEGER) AS rank
  FROM units
)
SELECT shop_domain, rank, variant_id, qty_sold FROM ranked WHERE rank <= 10
