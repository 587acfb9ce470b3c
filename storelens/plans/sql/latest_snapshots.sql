-- Newest snapshot per shop and variant; a null capture time counts as newest.
SELECT DISTINCT ON (shop_domain, variant_id)
  id, shop_domain, variant_id, product_id, price, inventory_quantity, captured_at, product_title, variant_title
FROM variant_snapshots
ORDER BY shop_domain, variant_id, captured_at DESC NULLS FIRST, id DESC
