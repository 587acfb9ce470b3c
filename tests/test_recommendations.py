"""Hand-worked rule cases: thresholds, gift cards, unusable prices, repeated lines."""

from storelens.plans.recommendations import recommendations, recommendation_summary
from tests.helpers import AS_OF, pages, ts

SHOP = "a.example"


def variant(vid, stock, price="2.50", product=1):
    return {"id": vid, "product_id": product, "title": f"T{vid}", "sku": f"S{vid}", "price": price,
            "inventory_quantity": stock, "updated_at": "2026-06-01T00:00:00Z"}


def order(oid, lines, days_ago=1):
    created = ts(days_ago).strftime("%Y-%m-%dT%H:%M:%SZ")
    return {"id": oid, "created_at": created, "updated_at": created,
            "line_items": [{"variant_id": v, "quantity": q} for v, q in lines]}


def run(spark, variants, orders, products):
    vf = pages(spark, [(SHOP, 1, {"variants": variants})])
    of = pages(spark, [(SHOP, 1, {"orders": orders})])
    pf = pages(spark, [(SHOP, 1, {"products": products})])
    return vf, of, pf, {r.variant_id: r for r in recommendations(vf, pf, of, AS_OF).collect()}


def test_rules(spark):
    variants = [variant(1, 11), variant(2, 10), variant(3, 50), variant(4, 20, "10.50"), variant(5, 19, "10.50"),
                variant(6, 2, "10.50"), variant(7, -1, "10.50"), variant(8, None, "10.50"), variant(9, 3, "10.50"),
                variant(10, 20, "10.50", product=2), variant(11, 20, "10.50", product=3),
                variant(12, 20, "10.50", product=4)]
    for i, bad in enumerate([None, "", "0", "abc", "NaN", "Infinity"]):
        variants.append(variant(20 + i, 20, bad))
    orders = [order(1, [(1, 2), (1, 1)]), order(2, [(2, 3), (3, 2), (6, 1), (7, 1), (8, 1), (9, 1)]),
              order(3, [(3, 5)], days_ago=40), order(4, [(0, 9), (None, 9), (4, "0")])]
    products = [{"id": 1, "product_type": "Hats"}, {"id": 2, "product_type": "Gift Card"},
                {"id": 3, "product_type": "GIFTCARD"}, {"id": 4, "product_type": "Gift Cards"}]
    vf, of, pf, recs = run(spark, variants, orders, products)
    assert recs[1].type == "price_increase" and recs[1].suggested_price == 2.63 and recs[1].sales_in_window == 3
    assert 2 not in recs and 3 not in recs and 5 not in recs and 9 not in recs
    assert recs[4].type == "price_decrease" and recs[4].suggested_price == 9.97
    assert recs[12].type == "price_decrease" and recs[12].product_type == "Gift Cards"
    assert {recs[v].type for v in (6, 7, 8)} == {"restock_alert"} and recs[6].suggested_price is None
    assert recs[8].inventory_quantity == 0
    assert 10 not in recs and 11 not in recs
    assert not any(20 <= v < 30 for v in recs)
    assert recs[1].rationale.startswith("Units sold: 3 over 30 days; units in stock: 11. Demand is steady, so try a price 5% higher")
    summary = recommendation_summary(vf, of, recommendation_recs := recommendations(vf, pf, of, AS_OF), AS_OF).first()
    assert summary.variants_considered == len(variants)
    assert summary.orders_considered == 3
    assert summary.generated == recommendation_recs.count()
