"""Physical plans of the main reports stay JVM-side, never form Cartesian products, and prune columns."""

import pytest

from storelens import jobs
from storelens.plans.overview import first_sync_summary
from storelens.plans.quarantine import feed_quarantine
from storelens.sources.tables import load

FORBIDDEN = ["CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["slow_movers", "top_sellers", "dashboard_metrics", "slow_mover_presets",
                                  "recommendations", "store_stats", "first_sync_summary", "feed_quarantine",
                                  "inventory_activity", "current_feed_orders"])
def test_no_python_or_cartesian_nodes(spark, tiny, name):
    # These two jobs return what they stored, so their plans are built from the feeds here.
    if name == "feed_quarantine":
        df = feed_quarantine(*[load(spark, tiny, n) for n in
                               ["order_feed", "product_feed", "variant_feed", "account_feed"]])
    elif name == "first_sync_summary":
        df = first_sync_summary(load(spark, tiny, "order_feed"), load(spark, tiny, "variant_feed"), jobs.DEFAULT_AS_OF)
    else:
        df = getattr(jobs, name)(spark, tiny)
    text = plan_text(df)
    for node in FORBIDDEN:
        assert node not in text, (name, node)


def test_window_filter_is_pushed_to_the_scan(spark, tiny):
    units = plan_text(jobs.units_sold(spark, tiny))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in units


def test_snapshot_scan_reads_only_needed_columns(spark, tiny):
    text = plan_text(jobs.snapshot_counts(spark, tiny))
    assert "ReadSchema: struct<shop_domain:string,captured_at:timestamp>" in text


def test_recommendations_read_each_feed_once(spark, tiny):
    assert plan_text(jobs.recommendations(spark, tiny)).count("FileScan parquet") == 3
