"""Exact search for the vectors with the highest inner products, by a threshold in three phases.

A vector's components are split into ranges, so a score is the sum of one partial
score per range. First, every range of every block of vectors names its best
entries for a query; the k-th best full score among them is a safe cutoff. That
cutoff is then sent to all blocks, and each range gives the entries whose partial
score reaches an even share of it: a vector below the share in every range can't
reach the cutoff. Only the scores of these entries are worked out in full.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import partitions, read, stored

# Queries whose partial scores against one block are held in memory at a time.
QUERIES_AT_ONCE = 64
NO_CUTOFF = -2.0**62


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Every component times ``scale``, rounded down; null if a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as rows; a shorter one ends in zeros."""
    lists = lists.combine_chunks()
    values, n = lists.flatten().to_numpy(zero_copy_only=False), np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(n), n.max(initial=0)))
    out[np.arange(out.shape[1]) < n[:, None]] = values
    return out


def _partial_scores(vectors: np.ndarray, queries: np.ndarray, ranges: int) -> np.ndarray:
    """Scores by range, query and vector. Whole numbers stay exact up to 2^24 in single precision, up to 2^53 in double."""
    width = min(vectors.shape[1], queries.shape[1])
    top = width * np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0)
    kind = np.float32 if top < 2**24 else np.float64
    cuts = np.linspace(0, width, ranges + 1).astype(int)
    return np.stack([queries[:, a:b].astype(kind) @ vectors[:, a:b].T.astype(kind) for a, b in zip(cuts, cuts[1:])])


def _in_blocks(answer: Callable, ranges: int, names: list[str]):
    """Run ``answer`` for each query of a cell: (partial scores by range and vector, cutoff) to chosen vectors and scores."""
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("vec_id")
        ids, all_vectors = vectors["vec_id"].to_numpy(), matrix(vectors["values"])
        asked, all_queries = queries["query_id"].to_numpy(), matrix(queries["values"])
        cutoffs = queries["cutoff"].to_numpy()
        found = []
        for a in range(0, len(asked) if len(ids) else 0, QUERIES_AT_ONCE):
            parts = _partial_scores(all_vectors, all_queries[a:a + QUERIES_AT_ONCE], ranges)
            for i, query in enumerate(asked[a:a + QUERIES_AT_ONCE]):
                own = slice(*np.searchsorted(ids, [query, query + 1]))
                parts[:, i, own] = -np.inf
                at, scores = answer(parts[:, i], cutoffs[a + i])
                found.append((np.full(len(at), query), ids[at], scores))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=names)
    return run


def _best_of_lists(k: int):
    def answer(parts: np.ndarray, _) -> tuple[np.ndarray, np.ndarray]:
        """The full scores of the k best entries of every range."""
        k_here = min(k, parts.shape[1])
        at = np.unique(np.argpartition(-parts, k_here - 1, axis=1)[:, :k_here])
        scores = parts[:, at].sum(0, dtype=np.float64)
        at, scores = at[scores > -np.inf], scores[scores > -np.inf]
        best = np.argsort(-scores, kind="stable")[:k]
        return at[best], scores[best]
    return answer


def _above_cutoff(k: int):
    def answer(parts: np.ndarray, cutoff: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best entries of a block that reach the cutoff, ties to the smaller id."""
        at = np.flatnonzero((parts >= cutoff / len(parts)).any(0))
        scores = parts[:, at].sum(0, dtype=np.float64)
        at, scores = at[scores >= cutoff], scores[scores >= cutoff]
        best = np.argsort(-scores, kind="stable")[:k]
        return at[best], scores[best]
    return answer


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, ranges: int = 2, block: int = 1 << 18,
            least: int = 1 << 11) -> DataFrame:
    """The ``k`` highest inner products of every query: query_id, rank (from 1), vec_id and score.

    ``vectors`` has vec_id and values, ``queries`` query_id and values: arrays of whole numbers. A vector with
    the query's own id is no candidate; ties go to the smaller vec_id, and with fewer candidates all are returned.
    Rows with a null id or null values take no part, missing components count as zero, repeated vectors are
    candidates each, of repeated query ids the smallest vector asks. Scores are exact up to 2^53.

    Vectors and queries meet in cells of at most about ``block`` rows of either, each by itself in one task;
    blocks get smaller (down to ``least``) where that lets more tasks work.
    """
    spark = vectors.sparkSession
    vectors = vectors.filter("vec_id IS NOT NULL AND values IS NOT NULL").select("vec_id", "values")
    queries = (queries.filter("query_id IS NOT NULL AND values IS NOT NULL")
               .groupBy("query_id").agg(F.min("values").alias("values")))
    n, q = vectors.count(), queries.count()
    down = max(math.ceil(n / block), min(partitions(spark), math.ceil(n / least)), 1)
    across = max(math.ceil(q / block), 1)
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = vectors.withColumn("row", F.pmod(F.xxhash64("vec_id"), F.lit(down)).cast("int")).withColumn("column", numbers(across))

    def meet(asked: DataFrame, answer: Callable, schema: str) -> DataFrame:
        placed = (asked.withColumn("column", F.pmod(F.xxhash64("query_id"), F.lit(across)).cast("int"))
                  .withColumn("row", numbers(down)))
        names = [c.split()[0] for c in schema.split(", ")]
        return (dealt.groupBy("row", "column").cogroup(placed.groupBy("row", "column"))
                .applyInArrow(_in_blocks(answer, ranges, names), schema))

    schema = "query_id long, vec_id long, score long"
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    listed = meet(queries.withColumn("cutoff", F.lit(NO_CUTOFF)), _best_of_lists(k), schema)
    cutoffs = (listed.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") == k)
               .select("query_id", F.col("score").cast("double").alias("cutoff")))
    asked = stored(queries.join(cutoffs, "query_id", "left").fillna(NO_CUTOFF, ["cutoff"]), "cutoffs")
    return (meet(asked, _above_cutoff(k), schema).withColumn("rank", F.row_number().over(by_score))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five best matches of every ``every``-th stored embedding among all others."""
    vectors = stored(read(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("values")),
                     "whole-vectors")
    queries = vectors.filter(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    return nearest(vectors, queries)
