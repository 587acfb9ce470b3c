-- The shop with the largest registration id.
SELECT shop_domain, id, created_at FROM shops ORDER BY id DESC, shop_domain LIMIT 1
