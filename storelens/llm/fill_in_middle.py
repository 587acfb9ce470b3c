"""Fill-in-the-middle training texts: move the middle of a document behind its surroundings, reversibly.

Cuts fall between lines and are drawn from a hash of the document's id, so the
same document is always cut alike. A cut text becomes one byte buffer with a mark
before each part; neighbouring blocks of it then change places by three
reversals, and the same exchange leads back to the exact text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def exchange(buffer: bytearray, a: int, b: int, c: int) -> None:
    """Let the blocks from a to b and from b to c change places, by three reversals."""
    view = np.frombuffer(buffer, np.uint8)
    for start, end in ((a, b), (b, c), (a, c)):
        view[start:end] = view[start:end][::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text with its middle, from byte ``first`` to ``second``, put last: after the suffix (psm) or the prefix (spm)."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    suffix = second + len(PREFIX + MIDDLE)
    exchange(buffer, first + len(PREFIX) if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given; a plain text is its own."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    start, border = (SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX)
    exchange(buffer, buffer.find(start), buffer.find(border), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.find(mark)
        del buffer[at:at + len(mark)]
    return bytes(buffer)


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if text.endswith(b"\n") or not text else np.append(ends, len(text))


def characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def _cut(seed: int, percent: int, suffix_first: int):
    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def run(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for doc_id, text in zip(ids, texts):
            text = text.encode()
            digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
            h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
            ends = np.concatenate([[0], line_ends(text)])
            if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h[2] % 100 >= percent:
                rows.append((len(ends) - 1, "plain", None, None, text.decode()))
                continue
            first, second = sorted(int(ends[x % len(ends)]) for x in h[:2])
            form = "spm" if h[3] % 100 < suffix_first else "psm"
            rows.append((len(ends) - 1, form, characters(text[:first]), characters(text[first:second]),
                         rearrange(text, first, second, form).decode()))
        found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
    return run


def restored(output: Column, form: Column) -> Column:
    """The exact text behind a rearranged one."""
    @F.pandas_udf("string")
    def run(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(x.encode(), y).decode() for x, y in zip(outputs, forms)], dtype=object)
    return run(output, form)


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Per document: doc_id, n (lines), form, prefix_chars, middle_chars and the ``output`` text.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of those as
    suffix, prefix, middle (spm), the others as prefix, suffix, middle (psm). Null
    and empty texts, and texts that hold a mark, stay plain: they are returned as they are
    (a null text as an empty one), with null lengths. Repeated rows are treated alike,
    a null doc_id is hashed as an empty one, an empty table stays empty and other columns are ignored.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    cut = _cut(seed, percent, suffix_first)(key, F.coalesce("text", F.lit("")))
    return docs.select("doc_id", cut.alias("cut")).select("doc_id", "cut.*")


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form, lengths and digests of every document's rearranged text, and of the text restored from it."""
    found = fill_in_middle(read(spark, folder, "documents")).withColumn("text", restored(F.col("output"), F.col("form")))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
