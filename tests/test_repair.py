"""Repairs of stored tables on made-up pages."""

from storelens import jobs
from storelens.plans.history import audit_rows
from storelens.session import new_run_dir
from storelens.sources.feeds import scan_orders
from storelens.sources.store import TableStore
from tests.helpers import pages, table, ts
from tests.test_runs import landed
from tests.test_sync import SHOP, order_doc


def test_repair_applies_what_syncs_passed_over(spark):
    base = landed(spark, [order_doc(1, "2026-06-05T00:00:00Z", "newer", "2.00"), order_doc(2, "2026-05-05T00:00:00Z", "older"),
                          order_doc(3, "2026-06-05T00:00:00Z", "late page")])
    # Order 4 can't be stored in its newest copy, so its older one must not come back; order 5 has no readable time.
    more = [order_doc(4, "2026-06-01T00:00:00Z", "good"), order_doc(4, "2026-06-02T00:00:00Z", "bad", "abc"), order_doc(5, "?", "x")]
    pages(spark, [(SHOP, 2, {"orders": more})]).write.mode("append").parquet(f"{base}/order_feed.parquet")
    stored = [(SHOP, i, "", None, ts(30), "", "stored", None, None, None, "{}", ts(30)) for i in (1, 2, 9)]  # 1 June
    table(spark, "order_details", stored).write.mode("append").parquet(f"{base}/order_details.parquet")
    table(spark, "sync_state", [(SHOP, ts(0), None, None)]).write.mode("append").parquet(f"{base}/sync_state.parquet")
    run = new_run_dir(spark, "repair")
    report = lambda df: {r.entity: tuple(r)[2:] for r in df.collect()}
    assert report(jobs.repair_tables(spark, base, run=run)) == {"orders": (1, 1, 2, 4), "variants": (1, 0, 0, 1)}
    store = TableStore(spark, base, after=run)
    assert {r.order_id: r.fulfillment_status for r in store.read("order_details").collect()} == \
        {1: "newer", 2: "stored", 3: "late page", 9: "stored"}
    assert store.read("sync_state").first().orders_cursor == ts(0).replace(tzinfo=None)
    left = audit_rows(scan_orders(store.read("order_feed")), store.read("order_details"), "order_id", "orders")
    assert left.filter("finding IN ('missing', 'stale')").count() == 2
    assert report(jobs.repair_tables(spark, base, after=run)) == {"orders": (0, 0, 2, 4), "variants": (0, 0, 0, 1)}
