"""Near-duplicate detection with bottom-k sketches from one hash function.

A document is the set of its hashed word shingles, its sketch the k smallest of
them. Inverted lists of the retained values generate candidates, and only those
values of a sketch are listed that a near-duplicate cannot all lack: taken from the
rarest on, one more than the values it may miss. Passages that many documents share thus
propose no pairs. Documents of a list are first linked with its most typical
member; among documents still apart, every pair of a list is bounded by the
rarer values that it cannot share. The sketch of a pair's union, drawn from both
sketches, estimates its similarity and drops clearly different texts; every
link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import ascii_lower, read, stored, unused, words
from storelens.llm.sequences import Hashes, mixed, slices


def _shingles(names: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of texts laid end to end, by text and value, and how many each text has."""
    first = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    lengths = ends - first
    many = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    text = np.repeat(np.arange(len(ends)), many)
    at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + first[text]
    values = Hashes(names)(at, np.minimum(at + size, ends[text]))
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.bincount(text[new], minlength=len(ends))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def _sketches(size: int, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, names, ends in slices(batch, 1):
                values, n = _shingles(names, ends, size)
                first = np.cumsum(n) - n
                total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(values))])
                short = np.minimum(n, k)
                keep = np.arange(len(values)) - np.repeat(first, n) < k
                signed = (values[keep] ^ np.uint64(1 << 63)).view(np.int64)  # in the order of the unsigned values
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(n, pa.int64()),
                     pa.array((total[first + n] - total[first]).view(np.int64)),
                     _lists(signed, short)], ["doc", "n", "set", "sketch"])
    return run


def _sets(size: int):
    """Full shingle sets."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, names, ends in slices(batch, 1):
                values, n = _shingles(names, ends, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), _lists(values.view(np.int64), n)], ["doc", "values"])
    return run


def components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every id of the edges (a, b): columns id, component.

    Labels spread along edges and then jump to the label of their label, so
    chains shorten by half each time. Each step is written to the shared folder.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        spread = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                                F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("far"))
        moved = stored(spread.join(jump, "next").select("id", "old", F.least("next", "far").alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.filter("old != component").isEmpty():
            return labels


def _listed(sketches: DataFrame, percent: int, k: int, doubt: float) -> DataFrame:
    """Inverted lists: value, doc, n, ``own`` (share of the sketch that no other document has) and ``rarer``.

    ``rarer`` counts the document's values before this one, its own ones first, then by a fixed order of all values.

    A near-duplicate shares ``percent`` of a sketch, less ``doubt`` standard
    deviations where sketches are samples of larger sets.
    """
    share = percent / 100
    each = sketches.select("doc", "n", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    common = (each.withColumn("docs", F.count(F.lit(1)).over(Window.partitionBy("value"))).filter("docs > 1")
              .groupBy("doc", "n", "k").agg(F.sort_array(F.collect_list(F.struct("docs", "value"))).alias("common")))
    sampled = F.when(F.col("n") > share * k, doubt * F.sqrt(share * (1 - share) * F.col("k")
                                                            * (1 - share * F.col("k") / F.col("n")))).otherwise(0.0)
    own = F.col("k") - F.size("common")
    missing = F.floor((1 - share) * F.col("k") + sampled + 1e-9).cast("int")
    return (common.withColumn("own", own / F.col("k")).withColumn("room", missing + 1 - own).filter("room > 0")
            .select("doc", "n", "own", own.alias("alone"), F.posexplode(F.expr("slice(common, 1, room)")).alias("at", "c"))
            .select("c.value", "doc", "n", "own", (F.col("alone") + F.col("at")).alias("rarer")))


def link_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, k: int = 64, doubt: float = 4.0) -> DataFrame:
    """Group near-duplicate documents: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``size``-word shingles (A-Z in lower
    case) have ``percent`` of their union in common; a shorter text is one
    shingle. ``component_id`` is the smallest doc_id reachable over links, and that
    document is the one kept. Null and empty texts have no shingles and no links.
    Repeated rows and other texts with equal sets are in one group from the
    start. A null doc_id groups with nothing and is kept. Other columns are ignored.
    """
    names = F.transform(words(ascii_lower(F.col("text"))), lambda w: F.xxhash64(w)).alias("names")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    rows = stored(texts.select("doc", names).mapInArrow(
        _sketches(size, k), "doc bigint, n bigint, set bigint, sketch array<bigint>"), "sketches")
    usable = rows.filter("n > 0 AND doc IS NOT NULL")
    classes = usable.groupBy("set", "n").agg(F.min("doc").alias("first"))
    one_each = stored(usable.groupBy("set", "n").agg(F.min(F.struct("doc", "sketch")).alias("r")).select("r.*", "n"),
                      "distinct-sketches")
    lists = stored(_listed(one_each, percent, k, doubt), "inverted-lists")
    sets = stored(texts.join(lists.select("doc").distinct(), "doc").select("doc", names)
                  .mapInArrow(_sets(size), "doc bigint, values array<bigint>").dropDuplicates(["doc"]), "shingle-sets")

    def promising(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose union sketch allows the similarity, with one more deviation of doubt than the lists."""
        a, b = (one_each.select(F.col("doc").alias(x), F.col("sketch").alias(f"of_{x}")) for x in "ab")
        union = F.slice(F.sort_array(F.array_union("of_a", "of_b")), 1, k)
        share = percent / 100
        both = F.size(F.array_intersect(F.array_intersect("of_a", "of_b"), "union"))
        return (pairs.join(a, "a").join(b, "b").withColumn("union", union)
                .filter(both >= share * F.size("union") - (doubt + 1) * F.sqrt(share * (1 - share) * F.size("union")))
                .select("a", "b"))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that the full sets confirm."""
        a, b = (sets.select(F.col("doc").alias(x), F.col("values").alias(f"of_{x}")) for x in "ab")
        shared = F.size(F.array_intersect("of_a", "of_b"))
        return (promising(pairs).join(a, "a").join(b, "b").withColumn("shared", shared)
                .filter(100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared")))
                .select("a", "b"))

    alike = F.least("n", "other_n") * 100 >= percent * F.greatest("n", "other_n")
    by_list = Window.partitionBy("value")

    def typical_links(listed: DataFrame) -> DataFrame:
        """Links with the most typical member of a list, the one with the fewest shingles of its own.

        Each document tries the one it meets most.
        """
        tries = (listed.withColumn("t", F.min(F.struct("own", "doc", "n")).over(by_list)).withColumn("other_n", F.col("t.n"))
                 .filter(alike).filter("doc != t.doc").groupBy(F.col("doc").alias("a"), F.col("t.doc").alias("b"))
                 .agg(F.count(F.lit(1)).alias("times"))
                 .groupBy("a").agg(F.max(F.struct("times", "b")).alias("best")).select("a", "best.b"))
        return stored(linked(tries), "links")

    def place(listed: DataFrame, labels: DataFrame) -> DataFrame:
        return (listed.join(labels.withColumnRenamed("id", "doc"), "doc", "left")
                .withColumn("component", F.coalesce("component", "doc"))
                .withColumn("main", F.min(F.struct("own", "doc", "component")).over(by_list)["component"]))

    links = typical_links(lists)
    # Lists with documents still apart are drawn up again from full sets, where no doubt is left about what
    # a near-duplicate may miss; then each document apart is held against all others of its list.
    split = (place(lists, components(links)).withColumn("apart", F.max(F.col("component") != F.col("main")).over(by_list))
             .filter("apart").select("doc").distinct())
    full = sets.join(split, "doc").select("doc", F.size("values").cast("long").alias("n"), F.col("values").alias("sketch"))
    exact = stored(_listed(full, percent, 2**31 - 1, 0.0), "full-lists")
    links = links.union(typical_links(exact))
    placed = stored(place(exact, components(links)), "placed-lists")
    apart = placed.filter("component != main").select("value", F.col("doc").alias("a"), F.col("n").alias("other_n"),
                                                      F.col("rarer").alias("other_rarer"), F.col("component").alias("other"))
    # At the rarest value that two documents share, all rarer ones of either are not shared: that bounds their similarity.
    shared = F.least(F.col("n") - F.col("rarer"), F.col("other_n") - F.col("other_rarer"))
    bound = 100 * shared >= percent * (F.col("n") + F.col("other_n") - shared)
    pairs = (apart.join(placed, "value").filter((F.col("component") != F.col("other")) & alike & bound)
             .select(F.least("a", "doc").alias("a"), F.greatest("a", "doc").alias("b")).distinct())
    labels = components(links.union(linked(pairs)))
    groups = (classes.join(labels.withColumnRenamed("id", "first"), "first", "left")
              .select("set", "n", F.coalesce("component", "first").alias("component")))
    return (rows.join(groups, ["set", "n"], "left")
            .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_first(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, with all its columns; of repeated rows, one.

    Documents without words or without a doc_id are no one's duplicates and stay.
    """
    dropped = link_duplicates(docs.select("doc_id", "text"), size, percent).filter("NOT kept").select("doc_id").distinct()
    rest = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    one = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull() | (F.size(words(F.col("text"))) == 0),
                                              F.monotonically_increasing_id())).orderBy(F.xxhash64("text"))
    row = unused("_row", docs)
    return rest.withColumn(row, F.row_number().over(one)).filter(F.col(row) == 1).drop(row)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles."""
    return link_duplicates(read(spark, folder, "documents"), size=4)
