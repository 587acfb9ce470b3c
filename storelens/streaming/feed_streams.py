"""Restartable Structured Streaming jobs over landed pages.

Each job reads a feed folder as a file stream with a declared schema and runs
``foreachBatch`` with ``availableNow``: every micro-batch turns its pages into
a *delta* (the best row per key within the batch, with the ordering columns
that decide between copies) and writes it to ``<out>/<delta>/batch_id=<n>``
in overwrite mode. A replayed micro-batch therefore rewrites the same folder,
and the streaming checkpoint records progress so a restart resumes after the
last committed batch.

The current table is the start table merged with all deltas by a rule that is
associative and commutative (the largest ordering tuple per key, or the
smallest for first-write-wins), so the result does not depend on how pages
are split into micro-batches, on restarts, on replays, or on arrival order.
Each batch writes only its own rows, so a batch costs what it reads rather
than the size of the table.

Stored tables record up to which batch of which stream they are merged
(``stream_batches``), so a later run reads only the deltas since then. Across such
runs, of two copies with equal times the one merged later counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens import schemas
from storelens.functions.values import instant_lit
from storelens.operators.keyed import pick_per_key
from storelens.plans import sync
from storelens.sources import feeds
from storelens.sources.store import TableStore
from storelens.sources.tables import exists


def feed_stream(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """A stored feed as a stream, be it one file or a folder of files, with or without ``.parquet`` in its name."""
    return page_stream(spark, os.path.join(base, feed + "{.parquet,}"))


def page_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                recursive: bool = False) -> DataFrame:
    """Landed pages of a feed folder as a stream, with the declared page schema.

    ``recursive`` also reads files in sub-folders (pages landed per day or per batch).
    """
    reader = spark.readStream.schema(schemas.PAGES)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _write_delta(df: DataFrame, out_dir: str, name: str, batch_id: int) -> DataFrame:
    """Write a batch's rows and read them back, so that what follows doesn't compute them again."""
    path = os.path.join(out_dir, name, f"batch_id={batch_id}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _read_deltas(spark: SparkSession, out_dir: str, name: str, schema, since: int = -1) -> DataFrame:
    """The rows that batches after ``since`` wrote; the files of earlier ones are not opened."""
    path = os.path.join(out_dir, name)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).filter(F.col("batch_id") > since)


def merged_batch(store: TableStore, out_dir: str) -> int:
    """The last batch of a stream that the stored tables hold; -1 if none."""
    last = store.read("stream_batches").filter(F.col("stream") == out_dir).agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last


def record_merged(store: TableStore, out_dir: str, name: str) -> None:
    """Note that the stored tables now hold every batch that wrote a delta ``name``."""
    last = _read_deltas(store.spark, out_dir, name, "batch_id int").agg(F.max("batch_id")).first()[0]
    if last is not None:
        row = store.spark.createDataFrame([(out_dir, last)], schemas.STREAM_BATCHES)
        store.write("stream_batches", store.read("stream_batches").filter(F.col("stream") != out_dir).union(row))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, one ``foreachBatch`` call per micro-batch."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _cursor_delta(applied: DataFrame) -> DataFrame:
    return applied.groupBy("shop_domain").agg(F.max("updated_at").alias("cursor"))


def merged_cursors(spark: SparkSession, out_dir: str, sync_state: DataFrame, cursor: str, as_of,
                   since: int = -1) -> DataFrame:
    """The sync state after all committed batches: each cursor is the newest applied time, and never moves back."""
    deltas = _read_deltas(spark, out_dir, f"{cursor}s", "shop_domain string, cursor timestamp, batch_id int",
                          since)
    applied = deltas.select("shop_domain", F.col("cursor").alias("updated_at"))
    return sync.advance_cursor(sync_state, sync.changes_since(applied, sync_state, cursor), cursor, as_of)


# ------------------------------------------------------------------ order details


ORDER_DELTA_SCHEMA = (
    "shop_domain string, order_id bigint, name string, created_at_shop timestamp, updated_at_shop timestamp, "
    "financial_status string, fulfillment_status string, currency string, total_price decimal(18,2), "
    "customer_id bigint, raw_json string, page_seq bigint, pos int, batch_id int")


def order_sync_batch(pages: DataFrame, as_of) -> DataFrame:
    """The best copy per order within one batch of pages, in the order-details shape."""
    docs = feeds.scan_orders(pages).filter(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    best = sync.latest_orders(docs)
    rows = sync.order_detail_rows(best, as_of)
    return rows.join(best.select("shop_domain", F.col("id").alias("order_id"), "page_seq", "pos"),
                     ["shop_domain", "order_id"]).drop("updated_at")


def stream_order_sync(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str, as_of) -> None:
    """Keep order details current from a stream of order pages."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = _write_delta(order_sync_batch(batch, as_of), out_dir, "order_details", batch_id)
        _write_delta(_cursor_delta(delta.withColumnRenamed("updated_at_shop", "updated_at")),
                     out_dir, "orders_cursors", batch_id)

    run_available(stream, handle, checkpoint)


def _not_older(best: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """The winning documents, less those whose stored row is strictly later."""
    later = stored.select(*keys, F.col("updated_at_shop").alias("_stored")).join(
        best.select(*keys, "updated_at_shop"), keys).filter(F.col("_stored") > F.col("updated_at_shop")).select(*keys)
    return best.join(later, keys, "left_anti")


def order_changes(spark: SparkSession, out_dir: str, stored: DataFrame, as_of, since: int = -1) -> sync.Changes:
    """What batches after ``since`` change in stored order details.

    A stored row wins only when its ``updated_at_shop`` is strictly later;
    between documents, the later ``updated_at``, then the later landed copy.
    """
    deltas = _read_deltas(spark, out_dir, "order_details", ORDER_DELTA_SCHEMA, since).drop("batch_id")
    best = pick_per_key(deltas, sync.ORDER_KEY, ["updated_at_shop", "page_seq", "pos"])
    rows = _not_older(best, stored, sync.ORDER_KEY).withColumn("updated_at", instant_lit(as_of))
    return sync.Changes(rows.select(*schemas.ORDER_DETAILS.fieldNames()), sync.ORDER_KEY, sync.ORDER_DETAIL_COLUMNS)


def order_details_after_stream(spark: SparkSession, out_dir: str, start: DataFrame, as_of) -> DataFrame:
    """Order details after every committed batch: the start table plus the winning documents."""
    return order_changes(spark, out_dir, start, as_of).onto(start)


# ------------------------------------------------------------------ variants


VARIANT_DELTA_COLUMNS = ["shop_domain", "variant_id"] + sync.VARIANT_SYNC_COLUMNS + ["page_seq", "pos"]


def variant_sync_batch(pages: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Best storable copy per variant within one batch, and the skipped documents."""
    docs = sync.variant_documents(pages)
    skipped = docs.filter(F.col("reject_reason").isNotNull() | F.col("updated_at").isNull()).select(
        "shop_domain", "page_seq", "pos", "id",
        F.coalesce(F.col("reject_reason"), F.lit("bad_time")).alias("reason"))
    good = docs.filter(F.col("reject_reason").isNull() & F.col("updated_at").isNotNull())
    best = pick_per_key(good, ["shop_domain", "id"], ["updated_at", "page_seq", "pos"])
    rows = sync.variant_sync_rows(best, as_of).join(
        best.select("shop_domain", F.col("id").alias("variant_id"), "page_seq", "pos"),
        ["shop_domain", "variant_id"])
    return rows.select(*VARIANT_DELTA_COLUMNS), skipped


def stream_variant_sync(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str, as_of) -> None:
    """Keep the variants table current from a stream of variant pages."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        delta, skipped = variant_sync_batch(batch, as_of)
        _write_delta(skipped, out_dir, "quarantine", batch_id)
        delta = _write_delta(delta, out_dir, "variants", batch_id)
        _write_delta(_cursor_delta(delta.withColumnRenamed("updated_at", "_run").withColumnRenamed(
            "updated_at_shop", "updated_at")), out_dir, "variants_cursors", batch_id)

    run_available(stream, handle, checkpoint)


def variant_changes(spark: SparkSession, out_dir: str, stored: DataFrame, since: int = -1) -> sync.Changes:
    """What batches after ``since`` change in the stored variants; a strictly later stored row wins."""
    types = {f.name: f.dataType for f in schemas.VARIANTS.fields} | {"page_seq": T.LongType(), "pos": T.IntegerType(),
                                                                     "batch_id": T.IntegerType()}
    schema = T.StructType([T.StructField(c, types[c]) for c in [*VARIANT_DELTA_COLUMNS, "batch_id"]])
    deltas = _read_deltas(spark, out_dir, "variants", schema, since).drop("batch_id")
    best = pick_per_key(deltas, sync.VARIANT_KEY, ["updated_at_shop", "page_seq", "pos"])
    rows = _not_older(best, stored, sync.VARIANT_KEY).drop("page_seq", "pos")
    return sync.Changes(rows, sync.VARIANT_KEY, sync.VARIANT_SYNC_COLUMNS)


# ------------------------------------------------------------------ stored orders and lines


ORDER_FIRST_SCHEMA = ("id bigint, shop_domain string, created_at timestamp, total_price decimal(18,2), "
                      "page_seq bigint, pos int, batch_id int")
LINE_LAST_SCHEMA = "order_id bigint, variant_id bigint, quantity int, page_seq bigint, pos int, line_pos int, " \
                   "batch_id int"


def stream_order_ingest(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep stored orders (first write wins) and lines (last quantity wins) current from order pages."""
    from storelens.functions.values import money
    from storelens.operators.tables import offered_lines

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_delta(batch.select("shop_domain").distinct(), out_dir, "shops_seen", batch_id)
        docs = feeds.scan_orders(batch).filter(F.col("id").isNotNull())
        first = pick_per_key(docs, ["id"], ["page_seq", "pos"], newest=False,
                             columns=["shop_domain", "created_at", "total_price", "page_seq", "pos"])
        _write_delta(first.select("id", "shop_domain", "created_at",
                                  money(F.col("total_price"), 18, 2).alias("total_price"), "page_seq", "pos"),
                     out_dir, "shop_orders", batch_id)
        lines = offered_lines(docs)
        last = pick_per_key(lines, ["order_id", "variant_id"], ["page_seq", "pos", "line_pos"],
                            columns=["quantity", "page_seq", "pos", "line_pos"])
        _write_delta(last, out_dir, "order_items", batch_id)

    run_available(stream, handle, checkpoint)


def shops_after_stream(spark: SparkSession, out_dir: str, shops: DataFrame, as_of, since: int = -1) -> DataFrame:
    """Registered shops, with those that batches after ``since`` brought in."""
    from storelens.operators.tables import register_shops

    seen = _read_deltas(spark, out_dir, "shops_seen", "shop_domain string, batch_id int", since)
    return register_shops(shops, seen, seen, as_of)


def ingested(spark: SparkSession, out_dir: str, shop_orders: DataFrame, since: int = -1) -> tuple[DataFrame, DataFrame]:
    """Orders to add to the stored ones, and lines to write over the stored ones, from batches after ``since``."""
    orders = _read_deltas(spark, out_dir, "shop_orders", ORDER_FIRST_SCHEMA, since)
    first = pick_per_key(orders, ["id"], ["page_seq", "pos"], newest=False,
                         columns=["shop_domain", "created_at", "total_price"])
    lines = _read_deltas(spark, out_dir, "order_items", LINE_LAST_SCHEMA, since)
    last = pick_per_key(lines, ["order_id", "variant_id"], ["page_seq", "pos", "line_pos"], columns=["quantity"])
    return first.join(shop_orders.select("id"), "id", "left_anti"), last


# ------------------------------------------------------------------ snapshot capture


def capture_batch(pages: DataFrame, id_base: int) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows for every variant of every product of every page in the batch.

    ``captured_at`` is the page's landing time. Ids start at ``id_base`` and are
    unique within the batch, however large the pages' sequence numbers are.
    """
    from storelens.functions.values import money
    v = feeds.nested_variants(pages)
    prod, doc = F.col("product"), F.col("doc")
    pid = F.try_variant_get(prod, "$.id", "bigint")
    vid = F.try_variant_get(doc, "$.id", "bigint")
    price_text = F.try_variant_get(doc, "$.price", "string")
    price = money(price_text)
    rows = v.select(
        (F.lit(id_base) + F.monotonically_increasing_id()).alias("id"),
        "shop_domain", vid.alias("variant_id"), pid.alias("product_id"), price.alias("price"),
        F.coalesce(F.try_variant_get(doc, "$.inventory_quantity", "int"), F.lit(0)).alias("inventory_quantity"),
        F.col("landed_at").alias("captured_at"),
        F.when(feeds.is_json_string(prod, "title"), F.try_variant_get(prod, "$.title", "string"))
         .alias("product_title"),
        F.when(feeds.is_json_string(doc, "title"), F.try_variant_get(doc, "$.title", "string"))
         .alias("variant_title"),
        price_text.alias("_price_text"))
    valid_ids = F.col("variant_id").isNotNull() & (F.col("variant_id") != 0) & \
        F.col("product_id").isNotNull() & (F.col("product_id") != 0)
    rows = rows.filter(valid_ids)
    bad = F.col("_price_text").isNotNull() & F.col("price").isNull()
    return rows.filter(~bad).drop("_price_text"), rows.filter(bad)


def stream_snapshot_capture(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str,
                            id_base: int) -> None:
    """Append a capture of every variant of every landed product page, with ids above those of all batches before."""
    def after(rows: DataFrame, least: int) -> int:
        return max(least, (rows.agg(F.max("id")).first()[0] or 0) + 1)

    next_id = after(captured_rows(spark, out_dir), id_base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal next_id
        rows, bad = capture_batch(batch, next_id)
        _write_delta(bad, out_dir, "quarantine", batch_id)
        next_id = after(_write_delta(rows, out_dir, "variant_snapshots", batch_id), next_id)

    run_available(stream, handle, checkpoint)


def captured_rows(spark: SparkSession, out_dir: str, since: int = -1) -> DataFrame:
    """The snapshot rows of batches after ``since``. A replayed batch writes its folder again, so its rows are there once."""
    schema = T.StructType([*schemas.VARIANT_SNAPSHOTS.fields, T.StructField("batch_id", T.IntegerType())])
    return _read_deltas(spark, out_dir, "variant_snapshots", schema, since).drop("batch_id")


def id_base_for(spark: SparkSession, out_dir: str, snapshots: DataFrame) -> int:
    """The id offset of a capture stream, fixed at its first start so restarts reuse it."""
    marker = os.path.join(out_dir, "id_base")
    if exists(spark, marker):
        return int(spark.read.json(marker).first()["id_base"])
    top = snapshots.agg(F.max("id")).first()[0]
    base = int(top or 0) + 1
    spark.createDataFrame([(base,)], "id_base bigint").coalesce(1).write.json(marker)
    return base
