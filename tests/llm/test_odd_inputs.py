"""Odd rows in training-data operators: null beside large ids, clashing columns, control tokens, short items.

All texts are made up for the tests.
"""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import chat_format, decontamination, secret_scan

LARGE = 2**60 + 1  # a double can't tell it from its neighbours


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_conversations_with_large_and_null_ids_stay_apart(spark):
    turns = spark.createDataFrame([(LARGE, 0, "user", "a"), (LARGE + 1, 0, "user", "b"), (None, 0, "user", "c"),
                                   (LARGE, 1, "assistant", "d")], "conv_id long, turn int, role string, text string")
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_format.conversation_digests(turns).collect()}
    assert found == {LARGE: (2, 1), LARGE + 1: (1, 0), None: (1, 0)}


def test_edits_and_regenerations_reach_earlier_turns(spark):
    events = [(1, 0, None, "message", "user", "hi"), (1, 1, None, "message", "assistant", "hello"),
              (1, 2, None, "message", "user", "bye"), (1, 3, 0, "edit", None, "hey"), (1, 4, 1, "regenerate", None, None),
              (1, 5, 1, "delta", None, "good "), (1, 6, 1, "delta", None, "day"), (1, 7, None, "delta", None, "!")]
    out = chat_format.format_conversations(spark.createDataFrame(
        events, "conv_id long, seq long, turn long, kind string, role string, text string")).collect()
    assert [chat_format.parse(r.formatted) for r in sorted(out, key=lambda r: r.turn)] == \
        [("user", "hey"), ("assistant", "good day"), ("user", "bye!")]


def test_short_benchmark_items_are_found_word_for_word(spark):
    docs = spark.createDataFrame([(1, "He asked: what is  the CAPITAL? Then left."), (2, "What is the capitalist?"),
                                  (3, "so what is"), (4, "the capital"), (5, "Paris"), (6, "Paris in spring"), (None, None)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(1, "What is the capital?"), (2, "Paris."), (3, "?!"), (4, "")], "item_id long, text string")
    found = {tuple(r) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(1, 1, 10, 30, 0), (5, 2, 0, 5, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()} == {2, 3, 4, 6, None}


def test_spans_keep_their_places_in_texts_with_many_secrets(spark):
    text = "é token=abcdefgh, " * 1000
    row, = secret_scan.scan_secrets(spark.createDataFrame([(1, text, "x")], "doc_id long, text string, source string")).collect()
    assert [(s.start, s.end) for s in row.spans] == [(18 * i + 2, 18 * i + 16) for i in range(1000)]


def test_capital_codes_count_as_secrets_only_where_few_own_them(spark):
    own, shared = "QX7K2M9P4R8T1V6W3Y5Z0B2C", "AAAA1111BBBB2222CCCC3333"
    rows = [(0, f"code {own} here", "o0"), *((i, f"code {shared} here", f"o{i}") for i in range(1, 9))]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.s for r in found.select("doc_id", secret_scan.span_text(F.col("spans")).alias("s")).collect()} == \
        {0: "opaque:5:29", **{i: "" for i in range(1, 9)}}
