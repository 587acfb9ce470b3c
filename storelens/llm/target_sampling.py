"""Importance resampling: draw the documents that most resemble a target collection.

Words are hashed into buckets. A bucket's gain says how much likelier it is in
the target texts than in the documents, and a document's weight is the mean
gain of its words. Weights get random noise (Gumbel noise, so the highest scores
are a draw without replacement in proportion to the weights), and the k highest are taken. The k-th score
is found by distributed quickselect: each round counts all remaining scores below, at and above a
few random pivots and goes on between two of them. Only what is drawn gets sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import ascii_lower, read, stored

# ASCII letters and digits, and every character beyond ASCII, make up words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_lists(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for a null text."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def word_buckets(said: Column, buckets: int, longest: int = 1) -> Column:
    """The bucket of every run of 1 to ``longest`` consecutive words."""
    def runs(length: int) -> Column:
        if length == 1:
            return said
        first = F.slice(said, 1, F.greatest(F.size(said) - (length - 1), F.lit(0)))
        return F.transform(first, lambda _, i: F.array_join(F.slice(said, i + 1, length), " "))

    features = F.concat(*[runs(n) for n in range(1, longest + 1)])
    return F.transform(features, lambda x: (F.crc32(x.cast("binary")) % buckets).cast("int"))


def _counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket: one number per bucket reaches the driver."""
    out = np.zeros(buckets, np.int64)
    counted = features.select(F.explode("features").alias("bucket")).groupBy("bucket").count()
    for r in counted.collect():
        out[r["bucket"]] = r["count"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's smoothed shares of the target and of the source."""
    n, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())])


def _weigh(gain: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = np.asarray(lists.offsets).astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(gain[np.asarray(lists.values)])])
            n = np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n), pa.array((sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(n, 1))],
                ["doc_id", "n_words", "n_features", "weight"])
    return run


def kth_key(keys: DataFrame, k: int, pivots: int = 15) -> tuple | None:
    """The k-th smallest (a, b) of a table of two-number keys without nulls, k from 1; None if there are fewer.

    Each round draws random pivots among the keys still in question and counts
    the keys below and at each, so the range shrinks to about a ``pivots``-th and only pivots and
    counts reach the driver.
    """
    inside, key, seed = keys, F.struct("a", "b"), 0
    while chosen := sorted(tuple(r) for r in inside.orderBy(F.rand(seed)).limit(pivots).select("a", "b").collect()):
        at = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in chosen]
        found = inside.agg(*[F.count_if(c) for p in at for c in (key < p, key == p)]).first()
        low = high = None
        for i, pivot in enumerate(chosen):
            below, equal = found[2 * i], found[2 * i + 1]
            if k <= below:
                high = at[i]
                break
            if k <= below + equal:
                return pivot
            low, passed = at[i], below + equal
        if low is not None:
            inside, k = inside.filter(key > low), k - passed
        if high is not None:
            inside = inside.filter(key < high)
        seed += 1
    return None


def ranked(rows: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Number all rows from 1 in the given order, without bringing them into one task.

    The rows are sorted over all tasks; each task's number of rows then says where the next one's numbers start.
    """
    placed = stored(rows.orderBy(*order).withColumns({
        "_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}), "ranked")
    # One row per task, so a window over all of them stays small.
    before = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return placed.join(before, "_part").withColumn(name, F.col("_before") + F.col("_at") + 1).drop("_part", "_at", "_before")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000,
              longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, those most like the target texts first.

    Returns every document's doc_id, n_features, weight, score and rank (1, 2, 3... by falling score, ties to the
    smaller doc_id; null if not drawn). Null and empty texts have no features and weight 0, and are never drawn unless
    ``min_words`` is 0. Rows without a doc_id are scored, but neither counted nor drawn. Repeated rows each count; an
    empty table stays empty, and an empty target makes rare words likely. Columns other than doc_id and text are ignored.
    """
    def bag(df: DataFrame, *columns: Column) -> DataFrame:
        said = df.select(*columns, word_lists(F.col("text")).alias("said"))
        return said.withColumns({"n_words": F.size("said").cast("long"),
                                 "features": word_buckets(F.col("said"), buckets, longest)}).drop("said")

    rows = stored(bag(docs, F.col("doc_id").cast("long").alias("doc_id")), "word-buckets")
    gain = gains(_counts(rows, buckets), _counts(bag(target), buckets))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                           1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296)))
    scored = stored(rows.mapInArrow(_weigh(gain), "doc_id long, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + noise), "scores")
    eligible = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    k = percent * scored.filter(eligible).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    last = kth_key(scored.filter(eligible).select((-F.col("score")).alias("a"), F.col("doc_id").alias("b")), k) if k else None
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = eligible & (F.struct((-F.col("score")).alias("a"), F.col("doc_id").alias("b"))
                        <= F.struct(F.lit(last[0]).alias("a"), F.lit(last[1]).alias("b")))
    best = ranked(scored.filter(drawn).withColumn("_down", -F.col("score")), ["_down", "doc_id"])
    # Repeated rows may share the last place.
    return (best.select(*columns, F.when(F.col("rank") <= k, F.col("rank")).alias("rank"))
            .union(scored.filter(~drawn).select(*columns, F.lit(None).cast("long"))))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark texts, among the scores of all."""
    return draw_like(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
