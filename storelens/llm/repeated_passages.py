"""Substring deduplication: remove words in passages that already occur earlier in the corpus.

Every text is compressed in rounds, and each round replaces runs of one symbol,
then pairs of symbols, by new symbols. A symbol's name is a hash of what it
stands for, so all tasks name equal strings alike without talking to each other.
How a stretch of text is compressed depends only on the words around it; equal
passages therefore share their inner symbols wherever they occur. Each window of
words is listed under one such symbol, neighbouring windows under the same symbol
as one chunk. Equal chunks are found by one shuffle of these few entries; only
where chunks share a symbol but differ (where a repeat begins or ends) are
single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import partitions, read, stored, words
from storelens.llm.sequences import BASE, MIX, Hashes, mixed, slices

ROUNDS = 2
CHUNKS = "symbol bigint, content bigint, doc bigint, print int, start int, count int"


def compress(names: np.ndarray, text: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compress concatenated texts; name, and the words from ``low`` to ``high`` that settle it, of each symbol.

    ``text`` is the number of the text of each word, ``first`` and ``last`` its
    bounds. Symbols settled only by the edge of a text reach beyond it.
    """
    low, high = np.arange(len(names)), np.arange(1, len(names) + 1)
    for turn in range(ROUNDS):
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
        runs = np.flatnonzero(new)
        base, of = names[runs], text[runs]
        times = np.diff(runs, append=len(names)).astype(np.uint64)
        left = mixed(base + np.uint64(turn + 1)) >> np.uint64(63) == 0
        joined = np.zeros(len(runs), bool)  # to the run before
        joined[1:] = left[:-1] & ~left[1:] & (of[1:] == of[:-1])
        heads = np.flatnonzero(~joined)
        pair = np.append(joined[1:], False)[heads]
        name = np.where(times[heads] > 1, mixed(base[heads] + MIX * times[heads]), base[heads])
        after = np.minimum(heads + 1, len(runs) - 1)
        name = np.where(pair, mixed(name * BASE + mixed(base[after] + MIX * times[after])), name)
        begin = runs[heads]
        end = np.append(begin[1:], len(names))
        text_of = of[heads]
        before, behind = np.maximum(begin - 1, 0), np.minimum(end, len(names) - 1)
        low, high = (np.where((begin > 0) & (text[before] == text_of), low[before], first[text_of] - 1),
                     np.where((end < len(names)) & (text[behind] == text_of), high[behind], last[text_of] + 1))
        names, text = name, text_of
    return names, low, high


def smallest(rank: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Position of the smallest rank from a to b (excluded), the first one among equals."""
    level, best = 0, np.arange(len(rank))
    out = np.zeros(len(a), np.int64)
    size = np.frexp((b - a).astype(float))[1] - 1  # b - a is at least 2^size and below twice that
    while True:
        here = np.flatnonzero(size == level)
        x, y = best[a[here]], best[b[here] - (1 << level)]
        out[here] = np.where(rank[x] <= rank[y], x, y)
        if level >= size.max(initial=0):
            return out
        step = 1 << level
        other = np.append(best[step:], np.full(step, len(rank) - 1))[:len(best)]
        best = np.where(rank[best] <= rank[other], best, other)
        level += 1


def chunks(names: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Chunks of windows over concatenated texts: text, first window's start, windows, symbol and content."""
    first = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    lengths = ends - first
    text = np.repeat(np.arange(len(ends)), lengths)
    starts = np.arange(len(names))[np.arange(len(names)) + window <= ends[text]] if len(names) else text
    if not len(starts):
        return (np.empty(0, np.int64),) * 5
    hashes = Hashes(names)
    _, low, high = compress(names, text, first, ends)
    a, b = np.searchsorted(low, starts, "left"), np.searchsorted(high, starts + window, "right")
    some = b > a
    inside = (low >= 0) & (high <= len(names))
    settled = np.zeros(len(low), np.uint64)
    settled[inside] = hashes(low[inside], high[inside])
    chosen = np.full(len(starts), -1)
    chosen[some] = smallest(settled, a[some], b[some])
    # A window without a symbol of its own (runs, short cycles) stands alone under its whole content.
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (chosen[1:] < 0) | (text[starts[1:]] != text[starts[:-1]])
    head = np.flatnonzero(new)
    count = np.diff(head, append=len(starts))
    at, symbol = starts[head], chosen[head]
    content = hashes(at, at + count - 1 + window)
    return text[at], at - first[text[at]], count, np.where(symbol >= 0, settled[symbol], content), content


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _list_chunks(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, names, ends in slices(batch, 2):
                text, start, count, symbol, content = chunks(names, ends, window)
                row = pa.array(text + a)
                yield pa.RecordBatch.from_arrays(
                    [_long(symbol), _long(content), batch.column(0).take(row), batch.column(1).take(row),
                     pa.array(start, pa.int32()), pa.array(count, pa.int32())],
                    ["symbol", "content", "doc", "print", "start", "count"])
    return run


def _list_windows(window: int):
    """The single windows of the chunks asked for: doc, print, start and content."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column(3)
            first, parts = np.asarray(asked.offsets), asked.values
            begin, count = (np.asarray(parts.field(k)).astype(np.int64) for k in ("start", "count"))
            for a, b, names, ends in slices(batch, 2):
                here = slice(first[a], first[b])
                row = np.repeat(np.arange(b - a), np.diff(first[a:b + 1]))
                n = count[here]
                start = np.repeat(begin[here] - np.cumsum(n) + n, n) + np.arange(n.sum())
                row = np.repeat(row, n)
                at = start + np.concatenate([[0], ends[:-1]])[row].astype(np.int64)
                rows = pa.array(row + a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start, pa.int32()),
                     _long(Hashes(names)(at, at + window))], ["doc", "print", "start", "content"])
    return run


def _keep_rest(window: int):
    """Drop the words of repeated windows from each text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, repeats in zip(batch.column(1), batch.column(2)):
                said = (text.as_py() or "").encode().split()  # bytes split at ASCII white space only
                n = len(said)
                if repeats.is_valid and len(repeats):
                    part = repeats.values
                    start, count = (np.asarray(part.field(k)).astype(np.int64) for k in ("start", "count"))
                    edges = np.bincount(start, minlength=n + 1) - np.bincount(start + count - 1 + window, minlength=n + 1)
                    said = [w for w, covered in zip(said, np.cumsum(edges).tolist()) if not covered]
                out.append((n, n - len(said), b" ".join(said).decode()))
            n, removed, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Texts without repeated passages: doc_id, n_words, n_removed and text (kept words, joined by one space).

    A word goes if it lies in ``window`` consecutive words that also start
    earlier: in a document with a smaller doc_id, or further up in the same one.
    Rows with one doc_id count as one place, so a repeated row doesn't remove
    itself; a null doc_id comes before all others. Null and empty texts have no
    words; texts shorter than the window stay whole; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = rows.withColumns({"doc": F.coalesce("doc_id", F.lit(-2**63)), "print": F.hash("text")})
    names = F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("names")
    listed = keyed.select("doc", "print", names).mapInArrow(_list_chunks(window), CHUNKS)
    place = Window.partitionBy("symbol", "content").orderBy("doc", "start")
    alike = Window.partitionBy("symbol")
    repeats = stored(
        listed.withColumn("differ", F.min("content").over(alike) != F.max("content").over(alike))
        .withColumn("copy", F.rank().over(place) > 1).filter("copy OR differ")
        .select("doc", "print", "start", "count", "copy"), "repeated-chunks")

    dealt = keyed.repartition(partitions(spark), "doc", "print")  # texts are shuffled once for both joins below
    part = F.struct("start", "count")
    asked = repeats.filter("NOT copy").groupBy("doc", "print").agg(F.collect_list(part).alias("asked"))
    single = (dealt.join(asked, ["doc", "print"]).select("doc", "print", names, "asked")
              .mapInArrow(_list_windows(window), "doc bigint, print int, start int, content bigint"))
    again = (single.withColumn("copy", F.rank().over(Window.partitionBy("content").orderBy("doc", "start")) > 1)
             .filter("copy").select("doc", "print", "start", F.lit(1).alias("count")))
    gone = (repeats.filter("copy").select("doc", "print", "start", "count").unionByName(again)
            .groupBy("doc", "print").agg(F.collect_list(part).alias("repeats")))
    return (dealt.join(gone, ["doc", "print"], "left").select("doc_id", "text", "repeats")
            .mapInArrow(_keep_rest(window), "doc_id bigint, n_words bigint, n_removed bigint, text string"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document without its repeated passages, and a digest of the words it keeps."""
    kept = remove_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
