"""History reports on small made-up tables, with results worked out by hand."""

from decimal import Decimal

from storelens.operators.sales import sales_facts
from storelens.plans import history
from tests.helpers import AS_OF, pages, table, ts

SHOP = "a.example"


def snapshot(i, days, price, stock, variant=5, **delta):
    return (i, SHOP, variant, 1, None if price is None else Decimal(price), stock,
            None if days is None else ts(days, **delta), "P", "V")


def facts(spark, sales):
    """Sales as (days before the reporting instant, quantity) of variant 5."""
    orders = [(i, SHOP, None if d is None else ts(d), None) for i, (d, _) in enumerate(sales, 1)]
    return sales_facts(spark.createDataFrame([(i, 5, q) for i, (_, q) in enumerate(sales, 1)],
                                             "order_id long, variant_id long, quantity int"),
                       spark.createDataFrame(orders, "id long, shop_domain string, created_at timestamp, x int"))


def test_one_point_a_day_with_changes(spark):
    snaps = table(spark, "variant_snapshots", [
        snapshot(1, 10, "5.00", 3), snapshot(2, 10, "6.00", 4, hours=-2), snapshot(3, 7, None, -1),
        snapshot(4, 5, "4.50", None), snapshot(5, None, "9.00", 9)])
    rows = history.inventory_history(snaps).orderBy("day").collect()
    assert [(str(r.day), r.price, r.stock, r.price_change, r.stock_change) for r in rows] == [
        ("2026-06-21", Decimal("6.00"), 4, None, None), ("2026-06-24", None, -1, None, -5),
        ("2026-06-26", Decimal("4.50"), None, None, None)]
    assert history.inventory_history(snaps, ["b.example"]).isEmpty()


def test_days_of_cover(spark):
    snaps = table(spark, "variant_snapshots", [snapshot(1, 3, "5.00", 30), snapshot(2, 3, "5.00", 8, variant=6)])
    rows = {r.variant_id: r for r in history.restock_forecast(snaps, facts(spark, [(120, 4), (1, 8), (121, 50)]), AS_OF).collect()}
    assert (rows[5].qty_sold_window, rows[5].days_of_cover) == (12, 300.0)
    assert (rows[6].qty_sold_window, rows[6].days_of_cover) == (0, None)


def test_units_around_a_price_change(spark):
    snaps = table(spark, "variant_snapshots", [
        snapshot(1, 60, "5.00", 3), snapshot(2, 50, "5.00", 3), snapshot(3, 45, None, 3), snapshot(4, 40, "6.00", 3)])
    sales = facts(spark, [(81, 100), (80, 1), (51, 2), (50, 10), (45, 100), (40, 4), (11, 8), (10, 100), (None, 100)])
    row, = history.price_change_effects(snaps, sales).collect()
    assert (row.snapshot_id, row.old_price, row.new_price) == (4, Decimal("5.00"), Decimal("6.00"))
    assert (row.units_before, row.units_after) == (3, 12)


def test_rules_on_the_past(spark):
    snaps = table(spark, "variant_snapshots", [
        snapshot(1, 100, "5.00", 50), snapshot(2, 45, "5.00", 2), snapshot(3, 100, "0.00", 50, variant=6)])
    cutoffs = ["2026-04-22T00:00:00Z", "2026-05-22T00:00:00Z", "2026-03-01T00:00:00Z"]  # 70, 40 and 122 days before
    rows = history.rule_backtest(snaps, facts(spark, [(100, 3), (71, 1), (70, 5), (40, 7)]), cutoffs).orderBy("cutoff").collect()
    assert [(r.type, r.variants, r.units_before, r.units_after) for r in rows] == [
        ("price_increase", 1, 4, 5), ("restock_alert", 1, 5, 7)]


def test_audit_findings(spark):
    from storelens.sources.feeds import scan_products
    feed = pages(spark, [(SHOP, 1, {"products": [{"id": i, "updated_at": "2026-06-01T00:00:00Z"} for i in (1, 2, 3)]}),
                         (SHOP, 2, {"products": [{"id": 1, "updated_at": None}, {"id": None}]}), (SHOP, 3, "cut {")])
    stored = spark.createDataFrame([(SHOP, 1, ts(30)), (SHOP, 2, ts(31)), (SHOP, 9, None)],
                                   "shop_domain string, product_id long, updated_at_shop timestamp")
    rows = history.audit_rows(scan_products(feed), stored, "product_id", "products")
    assert {r.id: r.finding for r in rows.collect()} == {1: "current", 2: "stale", 3: "missing", 9: "not_landed"}
    assert tuple(history.audit_summary(rows).first())[2:] == (3, 3, 1, 1, 1)


def test_variant_stock_must_be_whole(spark):
    from storelens.plans.sync import variant_documents
    feed = pages(spark, [(SHOP, 1, {"variants": [{"id": i, "inventory_quantity": q} for i, q in
                                                 enumerate([3, "4", 2.5, True, None, "x", -2, 5.0], 1)]})])
    rejected = {r.id for r in variant_documents(feed).filter("reject_reason = 'bad_stock'").collect()}
    assert rejected == {3, 4, 6}


def test_capture_keeps_every_variant_of_a_large_product(spark):
    from storelens.streaming.feed_streams import capture_batch
    many = [{"id": i, "price": "1.00"} for i in range(1, 5001)]
    feed = pages(spark, [(SHOP, 1, {"products": [{"id": 1, "variants": many}, {"id": 2, "variants": many[:9]}]}),
                         (SHOP, 2, {"products": [{"id": 1, "variants": many[:9]}]})])
    rows, _ = capture_batch(feed, 100)
    assert rows.select("id").distinct().count() == 5018


def test_capture_takes_pages_with_large_sequence_numbers(spark):
    from storelens.streaming.feed_streams import capture_batch
    product = {"id": 1, "variants": [{"id": 7, "price": "1.00"}, {"id": 8, "price": "2.00"}]}
    rows, _ = capture_batch(pages(spark, [(SHOP, seq, {"products": [product]}) for seq in (1, 10**13, 2**62)]), 100)
    ids = [r.id for r in rows.collect()]
    assert len(set(ids)) == 6 and min(ids) >= 100


def test_log_survives_a_price_beyond_its_type(spark):
    from storelens.plans.recommendations import log_rows
    recs = spark.createDataFrame([(SHOP, 5, "restock_alert", Decimal("99999999999.00"), None, None, "made up")],
                                 "shop_domain string, variant_id long, type string, current_price decimal(18,2), "
                                 "suggested_price decimal(18,2), suggested_change_pct int, rationale string")
    row, = log_rows(recs, AS_OF).collect()
    assert row.current_price is None and row.variant_id == 5
