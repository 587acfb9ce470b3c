"""Scans of landed pages with made-up dirty bodies."""

from pyspark.sql import functions as F

from storelens import jobs, schemas
from storelens.operators.feed_state import current_feed_orders, order_lines, product_variants
from storelens.plans.quarantine import feed_quarantine
from storelens.session import new_run_dir
from storelens.sources.feeds import landed, page_health, scan_orders, scan_products, shop_profiles
from tests.helpers import pages, ts

SHOP = "a.example"

GOOD = {"orders": [
    {"id": 1, "name": "#1", "created_at": "2026-06-01T10:00:00+05:30", "updated_at": "2026-06-02 00:00:00",
     "financial_status": "Paid ", "total_price": "12.50", "customer": {"id": 77},
     "line_items": [{"variant_id": 5, "quantity": "2"}, {"variant_id": 5, "quantity": 1},
                    {"variant_id": 0, "quantity": 1}, {"variant_id": None, "quantity": 1},
                    {"variant_id": 6, "quantity": -1}]},
    {"id": 2, "created_at": "bad time", "updated_at": None, "line_items": {"variant_id": 5}},
    {"id": None, "name": "no id"},
]}


def test_scan_orders_dirty_pages(spark):
    feed = pages(spark, [
        (SHOP, 1, GOOD), (SHOP, 2, "not json"), (SHOP, 3, {"errors": "Throttled"}), (SHOP, 4, {"orders": []}),
        (SHOP, 5, '{"orders":[{"id":9}'), (SHOP, 6, {"orders": {"id": 1}}), (SHOP, 7, {"orders": None}),
    ])
    rows = scan_orders(feed).orderBy("page_seq", "pos").collect()
    assert [(r.page_seq, r.pos, r.id) for r in rows] == [(1, 0, 1), (1, 1, 2), (1, 2, None)]
    first = rows[0]
    assert first.created_at.isoformat() == "2026-06-01T04:30:00" and first.financial_status == "Paid "
    assert first.customer_id == 77 and first.total_price == "12.50"
    assert [(li.variant_id, li.quantity) for li in first.line_items][:2] == [(5, 2), (5, 1)]
    assert rows[1].created_at is None and rows[1].line_items is None
    lines = order_lines(feed).collect()
    assert sorted((r.order_id, r.line_pos, r.quantity) for r in lines) == [(1, 0, 2), (1, 1, 1)]
    reasons = {(r.page_seq, r.pos, r.reason) for r in feed_quarantine(feed, feed.limit(0), feed.limit(0),
                                                                      feed.limit(0)).collect()}
    assert {(2, None, "not_json"), (3, None, "api_error"), (5, None, "not_json"), (6, None, "no_member"),
            (7, None, "no_member"), (1, 1, "bad_time"), (1, 2, "missing_id")} <= reasons


def test_current_copy_prefers_latest_update_then_last_landed(spark):
    def doc(updated, status):
        return {"orders": [{"id": 1, "updated_at": updated, "financial_status": status}]}
    feed = pages(spark, [(SHOP, 1, doc("2026-06-02T00:00:00Z", "a")), (SHOP, 2, doc(None, "b")),
                         (SHOP, 3, doc("2026-06-02T00:00:00Z", "c")), (SHOP, 4, doc("2026-06-01T00:00:00Z", "d"))])
    row = current_feed_orders(feed).first()
    assert (row.financial_status, row.page_seq, row.copies) == ("c", 3, 4)


def test_products_titles_and_variants(spark):
    feed = pages(spark, [(SHOP, 1, {"products": [
        {"id": 1, "title": 123, "updated_at": "2026-06-01T00:00:00Z",
         "variants": [{"id": 10, "product_id": 99, "title": "V", "price": "1.005", "inventory_quantity": None},
                      {"id": 0, "price": "1"}, {"id": 11, "title": 5, "price": "", "inventory_quantity": "4"}]},
        {"id": 2, "title": "Plain", "variants": None}]}),
        (SHOP, 2, {"shop": {"name": " Shop ", "email": None, "plan_display_name": "Basic"}}),
        (SHOP, 3, {"shop": {"name": "Later", "email": "x@a.example", "plan_display_name": "Plus"}})])
    prods = {r.id: r for r in scan_products(feed).collect()}
    assert prods[1].title == "123" and prods[1].variant_count == 3 and prods[2].variant_count is None
    pv = {r.variant_id: r for r in product_variants(feed).collect()}
    assert set(pv) == {10, 11}
    assert pv[10].product_id == 1 and pv[10].product_title is None and str(pv[10].price) == "1.01"
    assert pv[10].inventory_quantity == 0 and pv[11].variant_title is None and pv[11].inventory_quantity == 4
    assert shop_profiles(feed).first().name == "Later"


def test_a_repeated_key_keeps_its_page(spark):
    feed = pages(spark, [(SHOP, 1, '{"orders":[{"id":1,"name":"a","name":"b"},{"id":2}]}')])
    assert sorted((r.id, r.name) for r in scan_orders(feed).collect()) == [(1, "b"), (2, None)]


def test_a_page_too_large_for_one_value_keeps_its_documents(spark):
    order = F.concat(F.lit('{"id":7,"note":"'), F.repeat(F.lit("x"), 10_000_000), F.lit('"}'))
    body = F.concat(F.lit('{"orders":['), F.array_join(F.array_repeat(order, 14), ","), F.lit("]}"))
    feed = pages(spark, [(SHOP, 1, "")]).withColumn("body", body)
    assert [(r.pos, r.id) for r in scan_orders(feed).select("pos", "id").collect()] == [(i, 7) for i in range(14)]
    assert feed_quarantine(feed, feed.limit(0), feed.limit(0), feed.limit(0)).filter("pos IS NULL").count() == 0


def test_text_after_the_document_makes_a_page_unreadable(spark):
    good = '{"orders": [{"id": 1}]}'
    bodies = [good, f" {good}\n", f"{good} trailing", f"{good}{good}", f"{good},{good}", f"{good}]", f"{good}}}", "", None, "[1"]
    feed = spark.createDataFrame([("a.example", i, ts(1), b) for i, b in enumerate(bodies)], schemas.PAGES)
    assert sorted(r.page_seq for r in scan_orders(feed).collect()) == [0, 1]
    assert page_health(landed(feed, "orders")).first().not_json == len(bodies) - 2


def test_scans_store_the_number_of_bad_pages(spark):
    base, run = new_run_dir(spark, "base"), new_run_dir(spark, "scan")
    bodies = ['{"orders": [{"id": 1}, {"id": 2}]}', '{"orders": []}', '{"orders"', '{"errors": "busy"}']
    spark.createDataFrame([(SHOP, i, ts(1), b) for i, b in enumerate(bodies)], schemas.PAGES).write.parquet(f"{base}/order_feed")
    assert jobs.scan_orders(spark, base, run).count() == 2
    health = spark.read.parquet(f"{run}/002-order_feed_health").first()
    assert (health.pages, health.not_json, health.api_error) == (4, 1, 1)
