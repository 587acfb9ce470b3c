"""Spark session settings and the shared storage root used for written tables.

Every job in this package is a plain DataFrame plan. The settings here are the
ones the plans rely on: UTC session time (ISO text without an offset is read as
UTC), adaptive query execution for runtime join selection, partition coalescing
and skew splitting, and a shared folder for written tables and checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans assume. AQE re-plans joins from measured sizes (so no
# broadcast is forced anywhere), coalesces small shuffle partitions and splits
# skewed ones, which matters when one shop holds a large share of all rows.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    # A repeated key in one document must not cost its whole page; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "storelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the one ``spark.checkpoint.dir`` names.

    A local session without that setting gets a fresh folder of its own, once;
    on a cluster the setting is required, since executors share no local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="storelens-"))
    return context.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return os.path.join(storage_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
