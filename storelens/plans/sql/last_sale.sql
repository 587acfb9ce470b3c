-- Latest order time of every variant ever sold, per shop.
WITH facts AS (
  SELECT o.shop_domain, i.order_id, i.variant_id, i.quantity, o.created_at
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
)
SELECT shop_domain, variant_id, MAX(created_at) AS last_sold_at FROM facts GROUP BY ALL
