"""Packing: fill training sequences with documents, by multiway differencing.

Documents are encoded and cut into full windows plus a rest in small parts. The
parts of a group are spread over as many windows as their tokens need: partial
partitions are merged two at a time, the widest spread ones first, the fullest
windows of one on the emptiest of the other, until one partition with nearly
equal windows is left. If a window is too full, the group gets more windows.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read, stored

# How a byte-level vocabulary splits text before merging bytes, and which characters stand for bytes in its file.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def byte_characters() -> dict[str, int]:
    """Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Texts to token ids as little-endian 32-bit integers, remembering a bounded number of words.

    A space between two other characters always starts a new unit, so units can
    be encoded once and looked up after that. Strings that the vocabulary file lists
    as added tokens get their own id wherever they stand in a text.
    """

    cut = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, vocabulary: dict[str, int], added: dict[str, int], remember: int = 400_000):
        import tiktoken

        to_byte = byte_characters()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items()
                 if all(c in to_byte for c in token) and token not in added}
        self._encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}
        self._room = remember
        self._added = {token: np.array([i], "<u4").tobytes() for token, i in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self._split = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if added else lambda text: [text]

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        return b"".join([self._added[part] if i % 2 else self._plain(part) for i, part in enumerate(self._split(text))])

    def _plain(self, text: str) -> bytes:
        first, *units = self.cut.split(text)
        known = self._known
        try:
            return self._ids(first) + b"".join([known[u] for u in units])
        except KeyError:
            pass
        out = [self._ids(first)]
        for u in units:
            ids = known.get(u)
            if ids is None:
                ids = self._ids(" " + u)
                if len(known) < self._room:
                    known[u] = ids
            out.append(ids)
        return b"".join(out)


_encoders: dict[int, Encoder] = {}


def _encoder(vocabulary: bytes) -> Encoder:
    """One encoder per Python worker and vocabulary."""
    key = zlib.crc32(vocabulary)
    if key not in _encoders:
        file = json.loads(vocabulary)
        _encoders[key] = Encoder(file["model"]["vocab"], {t["content"]: t["id"] for t in file.get("added_tokens") or ()})
    return _encoders[key]


def cuts(tokens: int, window: int, part: int) -> list[tuple[int, int]]:
    """Where a document is cut: full windows, then its rest in equal parts of at most ``part`` tokens."""
    full = tokens // window
    rest, at = tokens % window, full * window
    n = -(-rest // part)
    ends = [at + rest * (i + 1) // n for i in range(n)]
    return [(i * window, window) for i in range(full)] + [(a, b - a) for a, b in zip([at, *ends], ends)]


def encode_pieces(docs: DataFrame, tokenizer: str, window: int, part: int, end_id: int = 1) -> DataFrame:
    """Encode whole texts, add the end id, and list each document's pieces with a checksum of their ids."""
    with open(tokenizer, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file; does not grow with the data
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary.value)
        for batch in batches:
            out = []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(encode(text.as_py()) + end)
                n = len(ids) // 4
                out += [(row, a, size, zlib.crc32(ids[4 * a:4 * (a + size)]), n) for a, size in cuts(n, window, part)]
            row, *rest = (pa.array(x, pa.int64()) for x in (zip(*out) if out else [()] * 5))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), *rest],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, PIECES)


def spread(sizes: np.ndarray, k: int) -> np.ndarray:
    """Window (0 to k-1) of each item, with nearly equal sums, by multiway differencing."""
    n = len(sizes)
    above = np.arange(n)  # the item that an item was put on top of
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, items = np.zeros(k, np.int64), np.full(k, -1)
        sums[0], items[0] = size, i
        heap.append((-size, i, sums, items))
    heapq.heapify(heap)
    order = n
    while len(heap) > 1:
        _, _, a, x = heapq.heappop(heap)
        _, _, b, y = heapq.heappop(heap)
        b, y = b[::-1], y[::-1]
        both = (x >= 0) & (y >= 0)
        above[y[both]] = x[both]
        sums, items = a + b, np.where(x >= 0, x, y)
        down = np.argsort(-sums, kind="stable")
        sums, items = sums[down], items[down]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), order, sums, items))
        order += 1
    items = heap[0][3]
    while (above[above] != above).any():
        above = above[above]
    place = np.empty(n, np.int64)
    place[items[items >= 0]] = np.flatnonzero(items >= 0)
    return place[above]


def fill_windows(sizes: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """Spread items over the fewest windows that differencing finds room in; also their number."""
    k = max(1, -(-int(sizes.sum()) // window))
    while True:
        place = spread(sizes, k)
        most = int(np.bincount(place, sizes, k).max())
        if most <= window:
            return place, k
        k += max(1, int(k * (most - window) / window / 2))


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, part: int = 512, group: int = 1000) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens: one row per piece with its place.

    ``sequence_id`` is unique but not dense; offsets in a sequence have no gaps.
    Null and empty texts are one end id; repeated rows are packed once each; an
    empty table gives no rows; columns besides doc_id and text are ignored.
    Pieces are dealt evenly into groups of about ``group`` by row, not by key,
    so no group grows with the data or with a popular document.
    """
    pieces = stored(encode_pieces(docs, tokenizer, window, part)
                    .withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(pieces.count() / group))

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        sizes = rows["length"].to_numpy()
        place, rest = np.empty(len(sizes), np.int64), sizes < window
        used = 0
        if rest.any():
            place[rest], used = fill_windows(sizes[rest], window)
        place[~rest] = used + np.arange((~rest).sum())
        offset = pd.Series(sizes).groupby(place).cumsum().to_numpy() - sizes
        return (rows.drop_columns(["row", "group"]).append_column("sequence_id", pa.array(key[0].as_py() * 2**32 + place))
                .append_column("offset", pa.array(offset)))

    return (pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
            .groupBy("group").applyInArrow(run, PIECES + ", sequence_id bigint, offset bigint"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into 2048-token sequences (vocabulary: byte_bpe_50k.json in ``tokenizer_dir``)."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read(spark, folder, "documents"), tokenizer)
