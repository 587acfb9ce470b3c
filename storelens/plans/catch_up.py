"""Making up for scheduled runs that were missed: one run per run time, each going on from the one before.

A run sees only the pages that had landed by its time, syncs orders, logs
recommendations and commits. Its summary is written after that, to a folder named for the run
time, so a chain that was stopped resumes at the first time without a finished summary. What a
stopped run left behind is never read.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans import maintain, sync
from storelens.session import new_run_dir
from storelens.sources.store import TableStore
from storelens.sources.tables import exists

SUMMARY = ("run_at timestamp, shop_domain string, documents_offered bigint, cursor_before timestamp, "
           "cursor_after timestamp, orders_stored bigint, log_rows bigint")


def _run(store: TableStore, feeds: TableStore, at: datetime) -> DataFrame:
    """One scheduled run; returns its summary per shop."""
    as_of = at.isoformat()
    store.share_documents(feeds, at)
    before = sync.cursors(store.read("sync_state"), "orders_cursor").withColumnRenamed("_cursor", "cursor_before")
    report = maintain.run_sync(store, "orders", as_of, commit=False).report.select("shop_domain", "documents_offered")
    maintain.log_recommendations(store, as_of, commit=False)
    after = sync.cursors(store.read("sync_state"), "orders_cursor").withColumnRenamed("_cursor", "cursor_after")
    out = feeds.read("order_feed").select("shop_domain").union(feeds.read("variant_feed").select("shop_domain")).distinct()
    for part in (report, before, after,
                 store.read("order_details").groupBy("shop_domain").agg(F.count(F.lit(1)).alias("orders_stored")),
                 store.read("rec_logs").groupBy("shop_domain").agg(F.count(F.lit(1)).alias("log_rows"))):
        out = out.join(part, "shop_domain", "left")
    counts = ["documents_offered", "orders_stored", "log_rows"]
    return out.fillna(0, counts).select(F.lit(at).alias("run_at"), "shop_domain", "documents_offered", "cursor_before",
                                        "cursor_after", "orders_stored", "log_rows")


def missed_runs(spark: SparkSession, base: str, run_times: Sequence[str], folder: str, after: str | None = None) -> DataFrame:
    """Make up for the runs of ``run_times`` (ISO instants), in order of time, keeping their progress in ``folder``.

    The first run starts from the base tables, or from the finished run ``after``. Returns one row per run and
    shop with landed order or variant pages. Runs that finished before are neither repeated nor changed.
    """
    feeds = TableStore(spark, base, new_run_dir(spark, "missed-runs-feeds"))
    summaries = []
    for at in sorted(datetime.fromisoformat(t).astimezone(timezone.utc) for t in run_times):
        done = os.path.join(folder, f"{at:%Y%m%dT%H%M%S}")
        if not exists(spark, os.path.join(done, "_SUCCESS")):
            store = TableStore(spark, base, new_run_dir(spark, "missed-run"), after=after)
            summary = store.write_side("summary", _run(store, feeds, at))
            store.commit()
            summary.withColumn("run_dir", F.lit(store.run_dir)).coalesce(1).write.mode("overwrite").parquet(done)
        after = spark.read.schema("run_dir string").parquet(done).first().run_dir
        summaries.append(done)
    return spark.read.schema(SUMMARY).parquet(*summaries)
