"""Benchmark decontamination: find benchmark items in documents, with a few edits, by q-gram counting.

An item of m characters that occurs with at most e edits still shares
m - q + 1 - q*e of its q-grams with the text, all on neighbouring diagonals (text
position minus item position). Shared q-grams are counted in overlapping bands of
diagonals; bands that reach this bound are aligned, and matches within the edit
budget are reported. Letters are compared without case (A-Z), and all ASCII
punctuation and white space alike, byte by byte of UTF-8. Items too short for
this bound are found word for word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read

Q = 8  # bytes of a q-gram: one 64-bit number
FOLD = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + [*range(128, 256)], np.uint8)
MIX, TABLE_BITS = np.uint64(0x9E3779B97F4A7C15), 20  # multiplicative hashing into a table of flags
LEAKS = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"


def grams(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as numbers."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.empty(0, "<u8")
    steps = -(-n // Q)
    padded = np.concatenate([text, np.zeros(2 * Q, np.uint8)])
    out = np.empty(steps * Q, "<u8")
    for o in range(Q):
        out[o::Q] = padded[o:o + Q * steps].view("<u8")
    return out[:n]


def align(item: bytes, text: bytes, budget: int, diagonals: int) -> tuple[int, int, int] | None:
    """Fewest edits (at most ``budget``) that turn ``item`` into a part of ``text``, with its start and end.

    The part may start on any of the first ``diagonals`` positions. For each
    number of edits, only the furthest row reached on each diagonal is kept.
    """
    m, n = len(item), len(text)

    def slide(i: int, d: int) -> int:
        for step in (64, 8, 1):
            while i + step <= m and i + d + step <= n and item[i:i + step] == text[i + d:i + d + step]:
                i += step
        return i

    reached = {d: (slide(0, d), d) for d in range(min(diagonals, n + 1))}
    for edits in range(budget + 1):
        ends = [(start, d) for d, (i, start) in reached.items() if i >= m]
        if ends:
            start, d = ends[0]
            return edits, start, m + d
        further: dict[int, tuple[int, int]] = {}
        for d, (i, start) in reached.items():
            for diagonal, row in ((d, i + 1), (d + 1, i), (d - 1, i + 1)):
                if 0 <= row + diagonal <= n and row <= m and row > further.get(diagonal, (-1, 0))[0]:
                    further[diagonal] = (row, start)
        reached = {d: (slide(i, d), start) for d, (i, start) in further.items()}
    return None


@dataclass
class Items:
    """A block of benchmark items, ready to be searched for."""

    ids: list[int]
    texts: list[bytes]
    share: float
    least: int  # bytes from which on an item may hold edits

    def __post_init__(self):
        # Short items by first word, then by number of words: ids of each word sequence.
        self.short = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
        for i, said in zip(self.ids, map(bytes.split, self.texts)):
            if said and len(b" ".join(said)) < self.least:
                self.short[said[0]][len(said)][tuple(said)].append(i)
        long = [(i, t) for i, t in zip(self.ids, self.texts) if len(b" ".join(t.split())) >= self.least]
        self.ids, self.texts = [i for i, _ in long], [t for _, t in long]
        each = [grams(np.frombuffer(t, np.uint8)) for t in self.texts]
        codes = np.concatenate([*each, np.empty(0, "<u8")])
        item = np.repeat(np.arange(len(each)), [len(g) for g in each])
        at = np.concatenate([np.arange(len(g)) for g in each] + [np.empty(0, np.int64)])
        order = np.argsort(codes, kind="stable")
        self.codes, first = np.unique(codes[order], return_index=True)
        self.first = np.append(first, len(codes))
        self.item, self.at = item[order], at[order]
        self.flags = np.zeros(1 << TABLE_BITS, bool)
        self.flags[(self.codes * MIX) >> np.uint64(64 - TABLE_BITS)] = True
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.budget = (sizes * self.share).astype(np.int64)
        self.width = np.maximum(self.budget, 4)
        self.shared = np.maximum(sizes - Q + 1 - Q * self.budget, 1)

    def regions(self, text: np.ndarray) -> list[tuple[int, int]]:
        """(item, first diagonal) of the bands with enough shared q-grams."""
        codes = grams(text)
        where = np.flatnonzero(self.flags[(codes * MIX) >> np.uint64(64 - TABLE_BITS)])
        row = np.searchsorted(self.codes, codes[where])
        row[row == len(self.codes)] = 0
        real = self.codes[row] == codes[where] if len(self.codes) else np.zeros(0, bool)
        where, row = where[real], row[real]
        times = self.first[row + 1] - self.first[row]
        entry = np.repeat(self.first[row] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[entry]
        diagonal = np.repeat(where, times) - self.at[entry] + 2**20  # items are shorter than that
        found = []
        for shift in (0, 1):
            band = (diagonal + shift * self.width[item]) // (2 * self.width[item])
            keys, counts = np.unique(band * len(self.texts) + item, return_counts=True)
            i = keys % len(self.texts)
            enough = counts >= self.shared[i]
            i, band = i[enough], keys[enough] // len(self.texts)
            found += zip(i.tolist(), ((2 * band - shift) * self.width[i] - 2**20).tolist())
        return found

    def find(self, text: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(document, item, start, end, edits) in documents that lie end to end in ``text``; bytes from each start."""
        out = {}
        for i, diagonal in self.regions(text):
            width, item = int(self.width[i]), self.texts[i]
            middle = min(max(diagonal + width + len(item) // 2, 0), len(text) - 1)
            doc = int(np.searchsorted(ends, middle, "right"))
            begin = int(ends[doc - 1]) if doc else 0
            low, high = max(begin, diagonal - width), min(int(ends[doc]), diagonal + 3 * width + len(item))
            match = align(item, text[low:high].tobytes(), int(self.budget[i]), 4 * width)
            if match:
                edits, start, end = match
                key = (doc, self.ids[i], (low - begin + start) // len(item))
                out[key] = min(out.get(key, (edits + 1,)), (edits, low - begin + start, low - begin + end))
        found = [(d, i, a, b, e) for (d, i, _), (e, a, b) in out.items()]
        if self.short:
            for doc, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
                found += [(doc, *match, 0) for match in self.word_for_word(text[a:b].tobytes())]
        return sorted(found)

    def word_for_word(self, text: bytes) -> list[tuple[int, int, int]]:
        """(item, start, end) of the short items in a text; those of one or two words only where they are all of it."""
        said = text.split()
        found = [(at, n, i) for at, word in enumerate(said) if word in self.short
                 for n, items in self.short[word].items() if n > 2 or n == len(said)
                 for i in items.get(tuple(said[at:at + n]), ())]
        spans = [m.span() for m in re.finditer(rb"\S+", text)] if found else []
        return [(i, spans[at][0], spans[at + n - 1][1]) for at, n, i in found]


def matches(items: Items, texts: pa.ChunkedArray | pa.Array, slice_bytes: int = 4_000_000) -> Iterator[tuple]:
    """(row, item, start, end, edits) in a column of texts, positions in code points."""
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        raw = data[offsets[first]:offsets[last]]
        ends = offsets[first + 1:last + 1] - offsets[first]
        for doc, item, a, b, edits in items.find(FOLD[raw], ends) if len(raw) else ():
            text = raw[ends[doc - 1] if doc else 0:ends[doc]].tobytes()
            points = [len(text[:x].decode("utf-8", "ignore")) for x in (a, b)]
            yield first + doc, item, *points, edits
        first = last


def item_blocks(benchmark: DataFrame, share: float, least: int, block: int) -> Iterator[Items]:
    """The benchmark in blocks of about ``block`` bytes, so that what a task holds does not grow with it."""
    ids, texts, size = [], [], 0
    rows = benchmark.filter("text IS NOT NULL").select("item_id", "text").distinct()
    for r in rows.toLocalIterator():
        text = FOLD[np.frombuffer(r.text.encode(), np.uint8)].tobytes().strip()
        if text:
            ids, texts, size = [*ids, r.item_id], [*texts, text], size + len(text)
        if size >= block:
            yield Items(ids, texts, share, least)
            ids, texts, size = [], [], 0
    if ids:
        yield Items(ids, texts, share, least)


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.08, least: int = 30,
               block: int = 2_000_000) -> DataFrame:
    """One row per benchmark item found in a document: doc_id, item_id, start, end (code points) and edits.

    Up to ``share`` of an item's bytes may be edited. Items under ``least``
    bytes are found word for word, and those of one or two words only where they
    are the whole text, since such words alone are no leak. Null and empty texts hold no items;
    repeated rows each report theirs; other columns are ignored. Every block of
    the benchmark is held against all documents.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = docs.sparkSession.createDataFrame([], LEAKS)
    for items in item_blocks(benchmark, share, least, block):
        def run(batches: Iterable[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [*zip(*matches(items, batch.column(1)))] or [()] * 5
                row, *rest = (pa.array(x, pa.int64()) for x in found)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), *rest],
                                                 ["doc_id", "item_id", "start", "end", "edits"])
        out = out.unionByName(rows.mapInArrow(run, LEAKS))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.08, least: int = 30,
                  block: int = 2_000_000) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; see ``find_leaks``."""
    place = docs.columns.index("text")
    for items in item_blocks(benchmark, share, least, block):
        def run(batches: Iterable[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[m[0] for m in matches(items, batch.column(place))]] = False
                yield batch.filter(pa.array(clean))
        docs = docs.mapInArrow(run, docs.schema)
    return docs


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
