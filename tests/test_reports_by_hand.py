"""Reports and table jobs on one small made-up shop, with results worked out by hand."""

import os

import pytest

from storelens import jobs
from storelens.operators.tables import constraint_violations
from storelens.plans.recommendations import recommendation_labels
from storelens.session import new_run_dir
from storelens.sources.store import TableStore
from tests.helpers import pages, table, ts
from tests.test_runs import landed
from tests.test_sync import SHOP

IDLE = "idle.example"


def variant(vid, product, stock, price="10.00", **more):
    return {"id": vid, "product_id": product, "title": f"v{vid}", "sku": f"S{vid}", "price": price,
            "inventory_quantity": stock, "updated_at": "2026-06-01T00:00:00Z", **more}


def order(oid, created, lines):
    return {"id": oid, "name": f"#{oid}", "created_at": created, "updated_at": created, "total_price": "9.00",
            "line_items": [{"variant_id": v, "quantity": q} for v, q in lines]}


@pytest.fixture(scope="module")
def base(spark) -> str:
    """Variant 7 sells, 8 does not, 9 is nearly sold out, 10 is a gift card; orders 1 and 2 are recent, order 3 is old."""
    cups = [variant(7, 1, 40), variant(8, 1, 25, "20.00")]
    mugs, cards = [variant(9, 2, 2)], [variant(10, 3, 90)]
    folder = landed(spark, [order(1, "2026-06-20T00:00:00Z", [(7, 3), (9, 1)]), order(2, "2026-06-21T00:00:00Z", [(7, 1), (0, 5)]),
                            order(3, "2026-03-01T00:00:00Z", [(8, 6)])])
    products = [{"id": 1, "title": "Cup", "product_type": "", "updated_at": "2026-06-01T00:00:00Z", "variants": cups},
                {"id": 2, "title": "Mug", "product_type": None, "updated_at": "2026-05-01T00:00:00Z", "variants": mugs},
                {"id": 3, "title": "Card", "product_type": "Gift Card", "updated_at": "2026-06-02T00:00:00Z", "variants": cards}]
    add = lambda name, rows: rows.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    add("product_feed", pages(spark, [(SHOP, 1, {"products": products}), (SHOP, 2, {"products": products[:1]})]))
    # The page that the helper landed holds variant 7 with the same stock; here it comes again with the others.
    add("variant_feed", pages(spark, [(SHOP, 2, {"variants": [*cups, *mugs, *cards]}), (IDLE, 3, {"variants": []})]))
    add("account_feed", pages(spark, [(SHOP, 1, {"customers": [{"id": 1}, {"id": 2}, {"id": 1}]}), (SHOP, 2, {"shop": {"name": "A"}})]))
    add("shops", table(spark, "shops", [(SHOP, 4, None, ts(9), None)]))
    add("shop_orders", table(spark, "shop_orders", [(3, SHOP, ts(122), None)]))
    add("order_items", table(spark, "order_items", [(3, 8, 6), (99, 8, 1)]))
    add("sync_state", table(spark, "sync_state", [(SHOP, ts(11), None, None)]))
    return folder


def rows(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_pricing_rules_and_their_labels(spark, base):
    assert rows(jobs.price_increases(spark, base), "variant_id", "current_price", "suggested_price", "sales_in_window") == \
        [(7, 10.0, 10.5, 4)]
    assert rows(jobs.price_decreases(spark, base), "variant_id", "suggested_price", "inventory_quantity") == [(8, 19.0, 25)]
    assert rows(jobs.restock_alerts(spark, base), "variant_id", "inventory_quantity", "sales_in_window") == [(9, 2, 1)]
    assert rows(jobs.recommendation_labels(spark, base), "heading", "price_label", "suggested_label", "pct_label") == [
        ("price decrease — v8 (S8)", "$20.00", "$19.00", "-5%"), ("price increase — v7 (S7)", "$10.00", "$10.50", "+5%"),
        ("restock alert — v9 (S9)", "$10.00", None, None)]


def test_price_labels_round_halves_up(spark):
    recs = spark.createDataFrame([(SHOP, i, "restock_alert", p, None, None, None, None) for i, p in enumerate([2.125, 2.375, 1.005, 0.25])],
                                 "shop_domain string, variant_id long, type string, current_price double, suggested_price double, "
                                 "suggested_change_pct int, title string, sku string")
    assert rows(recommendation_labels(recs), "variant_id", "price_label") == \
        [(0, "$2.13"), (1, "$2.38"), (2, "$1.00"), (3, "$0.25")]


def test_stock_highlights(spark, base):
    assert rows(jobs.top_sellers_with_stock(spark, base), "rank", "variant_id", "qty_sold_60d", "inventory_quantity") == \
        [(1, 7, 4, 40), (2, 9, 1, 2)]
    assert rows(jobs.unsold_stock(spark, base), "variant_id", "inventory_quantity") == [(10, 90), (8, 25)]
    assert rows(jobs.unsold_highlights(spark, base), "rank", "variant_id") == [(1, 8), (2, 10)]


def test_counts_and_stats(spark, base):
    assert rows(jobs.entity_counts(spark, base), "shop_domain", "products", "variants", "customers") == [(SHOP, 3, 4, 2), (IDLE, 0, 0, 0)]
    assert rows(jobs.store_stats(spark, base), "shop_domain", "shop_name", "orders_last_30d", "inventory_units") == \
        [(SHOP, "A", 2, 157), (IDLE, None, 0, 0)]
    samples = rows(jobs.entity_samples(spark, base), "entity", "rank", "id")
    assert samples == sorted([("product", i, i) for i in (1, 2, 3)] + [("order", i, i) for i in (1, 2, 3)]
                             + [("customer", i, i) for i in (1, 2)] + [("variant", i, i + 6) for i in (1, 2, 3, 4)], key=repr)


def test_first_sync_delivers_its_sections(spark, base):
    run = new_run_dir(spark, "first-sync")
    found = jobs.first_sync_summary(spark, base, run=run)
    assert rows(found, *found.columns) == [(SHOP, 2, 1, 4, 2), (IDLE, 0, 0, 0, 0)]
    sections = {name.split("-")[-1]: spark.read.parquet(os.path.join(run, name)).count() for name in os.listdir(run)}
    assert (sections["top_sellers_with_stock"], sections["unsold_highlights"]) == (2, 2)


def test_feed_copies_and_catalog_rows(spark, base):
    assert rows(jobs.list_products(spark, base), "id", "title") == [(1, "Cup"), (2, "Mug"), (3, "Card")]
    assert rows(jobs.current_feed_variants(spark, base), "id", "page_seq", "pos", "copies") == \
        [(10, 2, 3, 1), (7, 2, 0, 2), (8, 2, 1, 1), (9, 2, 2, 1)]
    assert rows(jobs.variant_recordset(spark, base), "page_seq", "product_pos", "variant_pos", "variant_id") == \
        [(1, 0, 0, 7), (1, 0, 1, 8), (1, 1, 0, 9), (1, 2, 0, 10), (2, 0, 0, 7), (2, 0, 1, 8)]


def test_sync_preview_and_products(spark, base):
    june = ts(11).replace(tzinfo=None)
    assert rows(jobs.sync_preview(spark, base), "feed", "rows_offered", "cursor_before") == \
        [("catalog_variants", 6, None), ("orders", 2, june), ("products", 4, None), ("variants", 5, None)]
    assert rows(jobs.sync_products(spark, base), "product_id", "title") == [(1, "Cup"), (2, "Mug"), (3, "Card")]


def test_table_jobs(spark, base):
    assert rows(jobs.cascade_delete_shops(spark, base, [SHOP]), "table_name", "rows_before", "rows_removed") == \
        [("order_items", 2, 1), ("shop_orders", 1, 1), ("shops", 1, 1), ("variant_snapshots", 0, 0)]
    run = new_run_dir(spark, "nightly")
    refreshed = jobs.nightly_refresh(spark, base, run=run)
    assert rows(refreshed, *refreshed.columns) == [(SHOP, 3, 2, 4)]
    store = TableStore(spark, base, after=run)
    assert rows(store.read("rec_logs"), "variant_id") == [(7,), (8,), (9,)]
    assert rows(store.read("order_items"), "order_id", "variant_id", "quantity") == [(1, 7, 3), (1, 9, 1), (2, 7, 1), (3, 8, 6), (99, 8, 1)]


def test_legacy_columns_are_healed(spark):
    folder = landed(spark, [])
    base = new_run_dir(spark, "legacy")
    spark.createDataFrame([(None, SHOP, 5), (6, SHOP, None)], "id long, shop_domain string, order_id long") \
        .write.parquet(f"{base}/shop_orders.parquet")
    spark.createDataFrame([(5, 1, 1, 0, ""), (6, 1, 2, 0, None), (7, 1, 3, 0, ""), (6, 2, 4, 0, "B")],
                          "order_id long, variant_id long, quantity int, line_id long, shop_domain string") \
        .write.parquet(f"{base}/order_items.parquet")
    assert rows(jobs.heal_orders(spark, folder), "id") == []
    first = new_run_dir(spark, "setup")
    healed = jobs.setup_tables(spark, base, shop="new.example", run=first)
    want = [(5, 1, 1, SHOP), (6, 1, 2, SHOP), (6, 2, 4, "B"), (7, 1, 3, "")]
    assert healed.columns == ["order_id", "variant_id", "quantity", "shop_domain"] and rows(healed, *healed.columns) == want
    store = TableStore(spark, base, after=first)
    assert rows(store.read("shop_orders"), "id") == [(5,), (6,)] and rows(store.read("shops"), "shop_domain") == [("new.example",)]
    again = jobs.setup_tables(spark, base, shop="new.example", after=first)
    assert rows(again, *again.columns) == want


def test_constraint_checks_count_every_offending_row(spark):
    shops = table(spark, "shops", [("a", 1, None, None, None), ("a", 2, None, None, None), (None, 3, None, None, None)])
    orders = table(spark, "shop_orders", [(1, "a", None, None), (1, "a", None, None), (1, "gone", None, None), (None, None, None, None),
                                          (None, "a", None, None)])
    items = table(spark, "order_items", [(1, 5, 1), (1, 5, None), (1, None, 1), (1, None, 1), (8, 5, 1), (None, 5, 1)])
    snaps = table(spark, "variant_snapshots", [(i, s, v, p, *[None] * 5) for i, s, v, p in [(1, "a", 1, 1), (2, None, None, 1), (2, "x", 1, None)]])
    found = {(r.table_name, r.constraint_name): r.violations for r in constraint_violations(shops, orders, items, snaps).collect()}
    assert found == {
        ("shops", "shop_domain_unique"): 2, ("shops", "shop_domain_not_null"): 1,
        ("shop_orders", "id_unique"): 3, ("shop_orders", "id_not_null"): 2, ("shop_orders", "shop_domain_not_null"): 1,
        ("shop_orders", "shop_domain_fk"): 1,
        ("order_items", "order_variant_unique"): 2, ("order_items", "variant_id_not_null"): 2, ("order_items", "quantity_not_null"): 1,
        ("order_items", "order_id_fk"): 1,
        ("variant_snapshots", "id_unique"): 2, ("variant_snapshots", "shop_domain_not_null"): 1,
        ("variant_snapshots", "variant_id_not_null"): 1, ("variant_snapshots", "product_id_not_null"): 1,
        ("variant_snapshots", "shop_domain_fk"): 1}
