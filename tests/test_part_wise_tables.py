"""Upserts that leave untouched parts alone, erasure requests and missed runs, on made-up pages and tables."""

import os

import pytest
from pyspark.sql import functions as F

from storelens import jobs, schemas
from storelens.operators.keyed import upsert
from storelens.operators.sales import latest_snapshots
from storelens.plans import maintain
from storelens.session import new_run_dir
from storelens.sources.store import TableStore
from tests.helpers import AS_OF, pages, table, ts
from tests.test_runs import landed
from tests.test_sync import SHOP, order_doc

LINES = ["order_id", "variant_id"]


def files(folder: str) -> dict[str, int]:
    """Every file below a folder and when it was last written."""
    found = [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names]
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_upsert_writes_only_the_parts_of_changed_keys(spark):
    base = landed(spark, [])
    table(spark, "order_items", [(i, 1, 1) for i in range(200)]).write.mode("append").parquet(f"{base}/order_items.parquet")
    first, second = new_run_dir(spark, "first"), new_run_dir(spark, "second")
    store = TableStore(spark, base, first, parts=8)
    store.upsert("order_items", table(spark, "order_items", [(0, 1, 5)]), LINES, update=["quantity"])
    store.commit()
    before = files(first)

    later = TableStore(spark, base, second, after=first, parts=8)
    start = later.read("order_items")
    changes = table(spark, "order_items", [(3, 1, 9), (3, 2, 4)])
    want = sorted(map(tuple, upsert(start, changes, LINES, update=["quantity"]).collect()))
    got = later.upsert("order_items", changes, LINES, update=["quantity"])
    assert sorted(map(tuple, got.collect())) == want and len(want) == 201
    later.commit()
    # The first run's files are as they were, and at most two of eight parts were written again.
    assert files(first) == before
    written = spark.read.parquet(os.path.join(second, "002-order_items"))
    assert written.select("part").distinct().count() <= 2 < 8 and written.count() < 100
    reread = TableStore(spark, base, after=second)
    assert sorted(map(tuple, reread.read("order_items").collect())) == want
    # Another number of parts splits the table anew; no changes leave it alone.
    reread.upsert("order_items", changes.limit(0), LINES, update=["quantity"])
    assert sorted(map(tuple, reread.read("order_items").collect())) == want


def test_erasure_reaches_every_table_and_repeats_to_nothing(spark):
    base, other = landed(spark, []), "b.example"
    rows = {
        "shops": [(SHOP, 1, None, ts(9), None), (other, 2, None, ts(9), None)],
        "installs": [(SHOP, None, ts(9)), (SHOP, "read", ts(8)), (other, None, ts(9))],
        "sync_state": [(SHOP, None, None, None)],
        "shop_orders": [(1, SHOP, ts(5), None), (2, other, ts(5), None), (3, other, ts(5), None)],
        "order_items": [(1, 7, 1), (2, 7, 1), (2, 8, 1), (3, 7, 1), (9, 7, 1)],
        # Order 9 is not among the stored orders, so its line stays although its details go.
        "order_details": [(other, i, "", *[None] * 9) for i in (2, 3, 9)],
        "variant_snapshots": [(1, SHOP, 7, 1, None, 1, ts(1), None, None), (2, other, 7, 1, None, 1, ts(1), None, None)],
        "products": [(other, 1, "Cup", None)],
        "current_snapshots": [(1, SHOP, 7, 1, None, 1, ts(1), None, None), (2, other, 7, 1, None, 1, ts(1), None, None)],
    }
    for name, data in rows.items():
        table(spark, name, data).write.mode("append").parquet(f"{base}/{name}.parquet")
    run = new_run_dir(spark, "erase")
    found = jobs.erase_records(spark, base, shops=[SHOP], order_ids=[2, 9], run=run).collect()
    assert {r.table_name: (r.rows_before, r.rows_removed, r.rows_after) for r in found} == {
        "shops": (2, 1, 1), "installs": (3, 2, 1), "sync_state": (1, 1, 0), "shop_orders": (3, 2, 1),
        "order_items": (5, 3, 2), "order_details": (3, 2, 1), "variant_snapshots": (2, 1, 1), "products": (1, 0, 1),
        "variants": (0, 0, 0), "rec_logs": (1, 1, 0)}
    left = TableStore(spark, base, after=run)
    assert [r.shop_domain for r in left.read("current_snapshots").collect()] == [other]
    assert sorted(r.order_id for r in left.read("order_items").collect()) == [3, 9]
    assert left.read("order_items").columns == schemas.ORDER_ITEMS.fieldNames()
    again = jobs.erase_records(spark, base, shops=[SHOP], order_ids=[2, 9], after=run).collect()
    assert [r.rows_removed for r in again] == [0] * 10


def test_missed_runs_resume_where_they_stopped(spark, monkeypatch):
    base = landed(spark, [order_doc(1, "2026-06-05T00:00:00Z", "a")])
    late = pages(spark, [(SHOP, 2, {"orders": [order_doc(2, "2026-06-09T00:00:00Z", "b")]}), ("idle.example", 3, "not json")])
    late.withColumn("landed_at", F.lit(ts(-1))).write.mode("append").parquet(os.path.join(base, "order_feed.parquet"))
    times = ["2026-07-05T00:00:00Z", AS_OF]  # The pages landed a day before and a day after the first run.
    whole = jobs.missed_runs(spark, base, times).collect()
    rows = {(r.run_at.day, r.shop_domain): tuple(r)[2:] for r in whole}
    june = [ts(d).replace(tzinfo=None) for d in (26, 22)]
    assert rows == {(1, SHOP): (1, None, june[0], 1, 1), (1, "idle.example"): (0, None, None, 0, 0),
                    (5, SHOP): (2, june[0], june[1], 2, 2), (5, "idle.example"): (0, None, None, 0, 0)}

    folder, log = new_run_dir(spark, "chain"), maintain.log_recommendations
    with monkeypatch.context() as patch:
        def fail_later(store, as_of, **options):
            if as_of.startswith("2026-07-05"):
                raise RuntimeError("stopped")
            return log(store, as_of, **options)
        patch.setattr(maintain, "log_recommendations", fail_later)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.missed_runs(spark, base, times, folder)
    first = files(os.path.join(folder, "20260701T000000"))
    assert sorted(jobs.missed_runs(spark, base, times, folder).collect()) == sorted(whole)
    assert files(os.path.join(folder, "20260701T000000")) == first
    assert sorted(jobs.missed_runs(spark, base, times, folder).collect()) == sorted(whole)


def test_ingest_parses_each_feed_once(spark):
    store = TableStore(spark, landed(spark, [order_doc(1, "2026-06-05T00:00:00Z", "a")]))
    maintain.ingest_daily(store, AS_OF)
    for feed in ("order_feed", "product_feed"):
        plan = store.documents(feed)._jdf.queryExecution().optimizedPlan().toString()
        assert "parse_json" not in plan
    assert sum("_documents" in name for name in os.listdir(store.run_dir)) == 2
    assert store.read("shop_orders").count() == 1


def test_current_snapshots_follow_late_and_repeated_captures(spark):
    store = TableStore(spark, landed(spark, []), parts=4)
    row = lambda i, variant, captured: (i, SHOP, variant, 1, None, i, captured, None, None)
    capture = lambda *rows: store.append("variant_snapshots", table(spark, "variant_snapshots", rows))

    def check():
        want = latest_snapshots(store.read("variant_snapshots")).collect()
        assert sorted(store.read("current_snapshots").collect()) == sorted(want)

    capture(row(1, 7, ts(9)), row(2, 8, ts(9)), row(3, 7, ts(5)))
    maintain.current_snapshots(store)
    check()
    # A late capture, one of the same time with a larger id, a new variant and one without a time, which counts as newest.
    for rows in ([row(4, 7, ts(8)), row(5, 8, ts(9))], [row(6, 9, ts(2))], [row(7, 8, None), row(8, 8, ts(1))]):
        maintain.current_snapshots(store, capture(*rows))
        check()
    for day in (AS_OF, "2026-07-02T00:00:00Z", AS_OF):
        maintain.append_snapshots(store, day)
        check()


def test_pages_of_one_file_are_parsed_by_several_tasks(spark):
    base, setting = new_run_dir(spark, "one-file"), "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    made_up = [(SHOP, i, {"products": [{"id": 10 * i + j} for j in range(10)]}) for i in range(200)]
    pages(spark, made_up).coalesce(1).write.parquet(f"{base}/product_feed.parquet")
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1b")  # the pages are few, and Spark would put them together again
    try:
        found = TableStore(spark, base).documents("product_feed")
    finally:
        spark.conf.set(setting, before)
    assert found.count() == 2000 and len(found.inputFiles()) > 1
