"""Runs that go on from earlier ones, on made-up pages and tables."""

import os

import pytest

from storelens import jobs, schemas
from storelens.plans.dashboard import SlowMoverParams
from storelens.plans.recommendations import recommendations
from storelens.session import new_run_dir
from storelens.streaming import feed_streams as streams
from tests.helpers import pages
from tests.test_sync import SHOP, order_doc

LATER = "2026-07-02T00:00:00Z"
VARIANT = {"id": 7, "product_id": 1, "title": "Cup", "price": "10.00", "inventory_quantity": 40,
           "updated_at": "2026-06-01T00:00:00Z"}


def landed(spark, orders) -> str:
    """A base folder with one page of orders, one variant without sales, and otherwise empty tables."""
    base = new_run_dir(spark, "test-base")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    pages(spark, [(SHOP, 1, {"orders": orders})]).write.mode("append").parquet(os.path.join(base, "order_feed.parquet"))
    pages(spark, [(SHOP, 1, {"variants": [VARIANT]})]).write.mode("append").parquet(
        os.path.join(base, "variant_feed.parquet"))
    return base


def test_second_sync_starts_from_the_first_ones_cursor(spark):
    first, second = new_run_dir(spark, "first"), new_run_dir(spark, "second")
    jobs.sync_orders(spark, landed(spark, [order_doc(1, "2026-06-05T00:00:00Z", "a")]), run=first)
    # Order 2 is older than the stored cursor, so only order 3 is taken; order 1 stays from the first run.
    base = landed(spark, [order_doc(2, "2026-06-01T00:00:00Z", "old"), order_doc(3, "2026-06-09T00:00:00Z", "b")])
    table = jobs.sync_orders(spark, base, LATER, run=second, after=first)
    assert sorted(r.order_id for r in table.collect()) == [1, 3]
    state = jobs.advance_cursor(spark, base, LATER, after=second).first()
    assert state.orders_cursor.isoformat() == "2026-06-09T00:00:00"
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):  # a run that never finished
        jobs.sync_orders(spark, base, after=new_run_dir(spark, "unfinished"))


def test_log_holds_both_days(spark):
    base, first, second = landed(spark, []), new_run_dir(spark, "first"), new_run_dir(spark, "second")
    assert jobs.log_recommendations(spark, base, run=first).count() == 1
    jobs.log_recommendations(spark, base, LATER, run=second, after=first)
    log = jobs.TableStore(spark, base, after=second).read("rec_logs")
    assert log.count() == log.select("id").distinct().count() == log.select("created_at").distinct().count() == 2


def test_stream_resumes_and_moves_cursors(spark):
    base = landed(spark, [order_doc(1, "2026-06-05T00:00:00Z", "a"), order_doc(2, "2026-06-07T00:00:00Z", "b")])
    folder, first, second = (new_run_dir(spark, x) for x in ("stream", "first", "second"))
    assert jobs.stream_order_sync(spark, base, folder=folder, run=first).count() == 2
    pages(spark, [(SHOP, 2, {"orders": [order_doc(1, "2026-06-08T00:00:00Z", "c")]})]).write.mode("append").parquet(
        os.path.join(base, "order_feed.parquet"))
    table = jobs.stream_order_sync(spark, base, LATER, folder=folder, run=second, after=first)
    assert {r.order_id: r.fulfillment_status for r in table.collect()} == {1: "c", 2: "b"}
    state = jobs.TableStore(spark, base, after=second).read("sync_state").first()
    assert state.orders_cursor.isoformat() == "2026-06-08T00:00:00"


def test_order_ingest_stream_registers_shops(spark):
    run = new_run_dir(spark, "ingest")
    doc = {**order_doc(1, "2026-06-05T00:00:00Z", "a"), "line_items": [{"variant_id": 7, "quantity": 2}]}
    rows = jobs.stream_order_ingest(spark, landed(spark, [doc]), run=run).collect()
    assert [(r.order_id, r.variant_id, r.quantity, r.shop_domain) for r in rows] == [(1, 7, 2, SHOP)]
    assert [r.shop_domain for r in jobs.TableStore(spark, "", after=run).read("shops").collect()] == [SHOP]


def test_parameters_outside_their_range_raise(spark):
    with pytest.raises(ValueError, match="from 30 to 365"):
        SlowMoverParams(window_days=7)
    empty = spark.createDataFrame([], schemas.PAGES)
    with pytest.raises(ValueError, match="from 1 to 90"):
        recommendations(empty, empty, empty, LATER, window_days=91)


def test_catalog_merge_keeps_product_and_creation_of_known_variants(spark):
    base = landed(spark, [])
    # Variant 7 is known under product 1; the catalog now lists it, and a new one, under product 2.
    jobs.sync_variants(spark, base, run=(first := new_run_dir(spark, "first")))
    product = {"id": 2, "title": "Cups", "variants": [{**VARIANT, "product_id": 2, "price": "12.00"},
                                                      {**VARIANT, "id": 8, "product_id": 2}]}
    pages(spark, [(SHOP, 1, {"products": [product]})]).write.mode("append").parquet(
        os.path.join(base, "product_feed.parquet"))
    rows = jobs.sync_variant_catalog(spark, base, after=first).collect()
    assert sorted((r.variant_id, r.product_id, str(r.price)) for r in rows) == [(7, 1, "12.00"), (8, 2, "10.00")]


def test_stream_runs_merge_only_batches_since_the_last_one(spark):
    base = landed(spark, [order_doc(1, "2026-06-05T00:00:00Z", "a")])
    product = {"id": 1, "title": "Cup", "variants": [VARIANT, {**VARIANT, "id": 8, "price": "abc"}]}
    feed = os.path.join(base, "product_feed.parquet")
    pages(spark, [(SHOP, 1, {"products": [product]})]).write.mode("append").parquet(feed)
    folder, first, second, third = (new_run_dir(spark, x) for x in ("captures", "first", "second", "third"))
    assert jobs.stream_snapshot_capture(spark, base, folder, first).count() == 1
    pages(spark, [(SHOP, 2, {"products": [product]})]).write.mode("append").parquet(feed)
    assert jobs.stream_snapshot_capture(spark, base, folder, second, after=first).count() == 2
    assert jobs.stream_snapshot_capture(spark, base, folder, third, after=second).count() == 2  # Nothing new landed.
    for run, n in ((first, 1), (second, 2), (third, 2)):
        stored = jobs.TableStore(spark, base, after=run).read("variant_snapshots")
        assert stored.count() == stored.select("id").distinct().count() == n
    store = jobs.TableStore(spark, base, after=second)
    since = streams.merged_batch(store, folder)
    assert since >= 1 and streams.captured_rows(spark, folder, since).count() == 0


def test_variant_stream_keeps_later_stored_rows(spark):
    base, folder, first, second = landed(spark, []), *(new_run_dir(spark, x) for x in ("variants", "first", "second"))
    assert [str(r.price) for r in jobs.stream_variant_sync(spark, base, folder=folder, run=first).collect()] == ["10.00"]
    older = {**VARIANT, "price": "1.00", "updated_at": "2026-05-01T00:00:00Z"}
    fresh = {**VARIANT, "id": 9, "price": "2.00"}
    pages(spark, [(SHOP, 2, {"variants": [older, fresh]})]).write.mode("append").parquet(
        os.path.join(base, "variant_feed.parquet"))
    rows = jobs.stream_variant_sync(spark, base, folder=folder, run=second, after=first).collect()
    assert {r.variant_id: str(r.price) for r in rows} == {7: "10.00", 9: "2.00"}
