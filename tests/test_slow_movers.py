"""Hand-worked slow-mover cases: thresholds, window edges, null stock and price, shop isolation."""

from decimal import Decimal

from storelens.operators.sales import sales_facts
from storelens.plans.dashboard import slow_movers, top_sellers
from tests.helpers import AS_OF, table, ts

SHOP, OTHER = "a.example", "b.example"


def build(spark):
    snaps, orders, items = [], [], []
    sid = 0

    def snap(variant, stock, price=Decimal("10.50"), shop=SHOP, when=None):
        nonlocal sid
        sid += 1
        snaps.append((sid, shop, variant, 100 + variant, price, stock, when or ts(1), f"P{variant}", f"V{variant}"))

    def sale(variant, qty, when, shop=SHOP):
        oid = 1000 + len(orders)
        orders.append((oid, shop, when, Decimal("1.00")))
        items.append((oid, variant, qty))

    snap(1, 20)
    snap(2, 19)
    snap(3, 50); sale(3, 1, ts(60))
    snap(4, 50); sale(4, 1, ts(59, hours=23))
    snap(5, 50); sale(5, 2, ts(120))
    snap(6, 50); sale(6, 2, ts(120, seconds=1))
    snap(7, 99, when=ts(10)); snap(7, 5)
    snap(8, None)
    snap(9, 50, price=None)
    snap(10, 30); sale(10, 5, ts(1), shop=OTHER)
    return (table(spark, "variant_snapshots", snaps), table(spark, "shop_orders", orders),
            table(spark, "order_items", items))


def test_hand_worked_cases(spark):
    snaps, orders, items = build(spark)
    facts = sales_facts(items, orders)
    rows = slow_movers(snaps, facts, AS_OF).filter("shop_domain = 'a.example'").collect()
    assert [r.variant_id for r in rows] == [9, 6, 3, 10, 1]
    by_id = {r.variant_id: r for r in rows}
    assert by_id[1].suggested_price == 9.97
    assert by_id[9].suggested_price == 0.0
    assert (by_id[3].days_since_last_sale, by_id[3].qty_sold_window) == (60, 1)
    assert (by_id[6].days_since_last_sale, by_id[6].qty_sold_window) == (120, 0)
    assert by_id[10].last_sold_at is None and by_id[10].days_since_last_sale is None
    assert {r.action_type for r in rows} == {"price_decrease"} and {r.discount_pct for r in rows} == {-5}


def test_null_capture_time_counts_as_newest(spark):
    snaps = table(spark, "variant_snapshots", [
        (1, SHOP, 1, 9, Decimal("1.00"), 5, ts(1), "new", "n"),
        (2, SHOP, 1, 9, Decimal("1.00"), 40, None, "null", "n"),
    ])
    facts = sales_facts(table(spark, "order_items", []), table(spark, "shop_orders", []))
    rows = slow_movers(snaps, facts, AS_OF).collect()
    assert [(r.variant_id, r.stock, r.product_title) for r in rows] == [(1, 40, "null")]


def test_top_sellers_rank_ties_by_numeric_id_and_titles_from_latest(spark):
    orders = table(spark, "shop_orders", [(1, SHOP, ts(5), None), (2, SHOP, ts(5), None), (3, SHOP, ts(200), None)])
    items = table(spark, "order_items", [(1, 10, 2), (2, 9, 2), (1, 11, 1), (3, 12, 50)])
    snaps = table(spark, "variant_snapshots", [
        (1, SHOP, 10, 1, None, 1, ts(3), "old", "o"), (2, SHOP, 10, 1, None, 1, ts(2), "new", "n")])
    rows = top_sellers(sales_facts(items, orders), snaps, AS_OF, k=2).orderBy("rank").collect()
    assert [(r.rank, r.variant_id, r.qty_sold, r.product_title) for r in rows] == [(1, 9, 2, None), (2, 10, 2, "new")]
