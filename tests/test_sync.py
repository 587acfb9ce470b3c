"""Syncs, upserts and streams on made-up pages: null overwrite, dry runs, cursors, replay."""

import os
import tempfile

from pyspark.sql import functions as F

from storelens.operators.keyed import upsert
from storelens.plans import sync
from storelens.streaming import feed_streams as streams
from tests.helpers import AS_OF, pages, table, ts

SHOP = "a.example"


def order_doc(oid, updated, status, total="1.00"):
    return {"id": oid, "name": f"#{oid}", "created_at": "2026-05-01T00:00:00Z", "updated_at": updated,
            "financial_status": "paid", "fulfillment_status": status, "total_price": total, "customer": None}


def test_upsert_overwrites_with_nulls_and_keeps_other_rows(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, u string, keep string")
    batch = spark.createDataFrame([(1, None), (3, "c")], "k int, u string")
    rows = sorted(upsert(target, batch, ["k"], update=["u"]).collect())
    assert [tuple(r) for r in rows] == [(1, None, "x"), (2, "b", "y"), (3, "c", None)]


def test_sync_orders_cursor_null_overwrite_and_dry_run(spark):
    feed = pages(spark, [(SHOP, 1, {"orders": [order_doc(1, "2026-06-01T00:00:00Z", "fulfilled"),
                                               order_doc(2, "2026-04-01T00:00:00Z", "x")]}),
                         (SHOP, 2, {"orders": [order_doc(1, "2026-06-03T00:00:00Z", None, "")]}),
                         ("new.example", 3, {"orders": [order_doc(5, "2026-06-03T00:00:00Z", "y")]})])
    details = table(spark, "order_details", [
        (SHOP, 1, "#1", None, ts(60), "paid", "fulfilled", "USD", None, None, "{}", ts(60)),
        (SHOP, 2, "#2", None, ts(90), "paid", "old", "USD", None, None, "{}", ts(90))])
    state = table(spark, "sync_state", [(SHOP, ts(45), ts(3), ts(45))])
    res = sync.sync_orders(feed, details, state, AS_OF)
    got = {(r.shop_domain, r.order_id): r for r in res.table.collect()}
    assert got[(SHOP, 1)].fulfillment_status is None and got[(SHOP, 1)].total_price is None
    assert got[(SHOP, 2)].fulfillment_status == "old"
    assert got[("new.example", 5)].fulfillment_status == "y"
    st = {r.shop_domain: r for r in res.state.collect()}
    assert st[SHOP].orders_cursor.isoformat() == "2026-06-03T00:00:00" and st[SHOP].variants_cursor == ts(3).replace(
        tzinfo=None)
    assert st["new.example"].variants_cursor is None
    dry = sync.sync_orders(feed, details, state, AS_OF, dry=True)
    assert sorted(map(tuple, dry.table.collect())) == sorted(map(tuple, details.collect()))
    # A second run over its own output changes nothing.
    again = sync.sync_orders(feed, res.table, res.state, AS_OF)
    assert sorted(map(tuple, again.table.collect())) == sorted(map(tuple, res.table.collect()))


def _write_page_files(spark, feed, folder):
    """One Parquet file per page, named so that file order is page order."""
    for r in feed.collect():
        spark.createDataFrame([r], feed.schema).coalesce(1).write.parquet(os.path.join(folder, f"p{r.page_seq:05d}"))


def test_order_stream_equals_batch_under_splits_restarts_and_replays(spark):
    docs = []
    for seq in range(1, 9):
        docs.append((SHOP, seq, {"orders": [order_doc(seq % 3, f"2026-06-0{1 + seq % 4}T00:00:00Z", f"s{seq}"),
                                            order_doc(10 + seq, "2026-06-01T00:00:00Z", "n")]}))
    docs.append((SHOP, 9, "not json"))
    feed = pages(spark, docs)
    start = table(spark, "order_details", [
        (SHOP, 1, "#old", None, ts(0), "paid", "kept", "USD", None, None, "{}", ts(0)),
        (SHOP, 50, "#50", None, ts(90), "paid", "idle", "USD", None, None, "{}", ts(90))])
    empty_state = table(spark, "sync_state", [])
    # The batch sync overwrites without comparing times; the stream keeps a stored row
    # that is strictly newer than every document, so order 1 is compared on its own.
    batch = sync.sync_orders(feed, start, empty_state, AS_OF).table.drop("updated_at").filter("order_id != 1")

    root = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(root, "src")
    _write_page_files(spark, feed, src)
    out, cp = os.path.join(root, "out"), os.path.join(root, "cp")
    # First run sees three files per micro-batch and stops; a restart picks up the rest.
    streams.stream_order_sync(spark, streams.page_stream(spark, src, max_files_per_trigger=3, recursive=True), out, cp, AS_OF)
    streams.stream_order_sync(spark, streams.page_stream(spark, src, max_files_per_trigger=2, recursive=True), out, cp, AS_OF)
    got = streams.order_details_after_stream(spark, out, start, AS_OF).drop("updated_at")
    assert spark.read.parquet(os.path.join(out, "order_details")).select("batch_id").distinct().count() >= 3
    got_rows = sorted(map(tuple, got.collect()))
    assert sorted(map(tuple, got.filter("order_id != 1").collect())) == sorted(map(tuple, batch.collect()))
    kept = [r.fulfillment_status for r in got.filter(F.col("order_id") == 1).collect()]
    # Replaying a committed batch rewrites the same delta, so nothing changes.
    delta = spark.read.parquet(os.path.join(out, "order_details", "batch_id=0"))
    delta.write.mode("overwrite").parquet(os.path.join(root, "copy"))
    spark.read.parquet(os.path.join(root, "copy")).write.mode("overwrite").parquet(
        os.path.join(out, "order_details", "batch_id=0"))
    again = streams.order_details_after_stream(spark, out, start, AS_OF).drop("updated_at")
    assert sorted(map(tuple, again.collect())) == got_rows
    # The stored row wins only when strictly later than every document.
    assert kept == ["kept"]
