-- Stored lines with their order's shop and creation time.
WITH facts AS (
  SELECT o.shop_domain, i.order_id, i.variant_id, i.quantity, o.created_at
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
)
SELECT shop_domain, order_id, variant_id, quantity, created_at FROM facts
