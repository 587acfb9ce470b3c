"""Vector search, fill-in-the-middle texts and target sampling against brute force. All rows are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import fill_in_middle, target_sampling, vector_search

NAN, INF = float("nan"), float("inf")


def embeddings(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, query_id string, rank int")
    return table.select("vec_id", "query_id", "rank", vector_search.whole_numbers(F.col("embedding")).alias("values"))


@pytest.mark.parametrize("block", [64, 1 << 18])
def test_nearest_matches_brute_force_with_ties_and_unusable_rows(spark, block):
    rng = np.random.default_rng(3)
    same = [0.25, -0.5, 0.125, 0.0]
    rows = [(i, same if i % 3 == 0 else rng.normal(0, 0.4, 4).round(3).tolist()) for i in range(400)]
    odd = [(1000, None), (1001, [0.1, None, 0.1, 9.0]), (1050, [NAN, 1.0, 1.0, 1.0]), (1002, [INF, 1.0, 1.0, 1.0]), (None, same)]
    vectors = embeddings(spark, rows + odd)
    queries = vectors.filter("vec_id % 50 = 0").select(F.col("vec_id").alias("query_id"), "values")
    found = vector_search.nearest(vectors, queries, k=5, block=block, least=50).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    want = []
    for q in range(0, 400, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == want


def test_nearest_with_few_or_no_candidates(spark):
    vectors = embeddings(spark, [(0, [1.0]), (1, [-1.0, 5.0]), (2, [])])
    queries = vectors.filter("vec_id = 0").select(F.col("vec_id").alias("query_id"), "values")
    assert [tuple(r) for r in vector_search.nearest(vectors, queries).orderBy("rank").collect()] == \
        [(0, 1, 2, 0), (0, 2, 1, -65536)]
    assert vector_search.nearest(vectors.limit(0), queries).count() == 0
    assert vector_search.nearest(vectors, queries.limit(0)).count() == 0


def test_texts_are_rearranged_by_lines_and_restored_exactly(spark):
    texts = [None, "", "\n", "one line", "é\n\nzwei\r\ndrei", "has a <S> mark\nx", "<<P\n>M>\n<", "line\n" * 5000, "日本\n" * 7]
    rows = [(i, texts[i % len(texts)]) for i in range(90)] + [(4, texts[4]), (None, "no\nid\n")]
    table = spark.createDataFrame([(*r, "f", "o") for r in rows], "doc_id long, text string, form string, output string")
    found = fill_in_middle.fill_in_middle(table).withColumn(
        "text", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    want = Counter()
    for i, text in rows:
        units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
        digest = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        if not text or "<S>" in text:
            want[i, len(units), "plain", None, None, text or "", text or ""] += 1
        elif h[3] % 100 < 50:
            want[i, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text] += 1
        else:
            want[i, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text] += 1
    assert Counter(map(tuple, found)) == want
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(table.limit(0)).count() == 0


def test_blocks_change_places_and_back():
    buffer = bytearray(b"--abcXY--")
    fill_in_middle.exchange(buffer, 2, 5, 7)
    assert buffer == b"--XYabc--"
    fill_in_middle.exchange(buffer, 2, 4, 7)
    assert buffer == b"--abcXY--"


def brute_draw(rows, target, percent, min_words):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    buckets = lambda t: [zlib.crc32(w.encode()) % 10000 for w in split(t)]
    source, wanted = (Counter(b for t in texts for b in buckets(t)) for texts in ([t for _, t in rows], target))
    s_all, t_all = source.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000))))
    out = []
    for i, text in rows:
        found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n for n, r in enumerate(able[:percent * len(able) // 100], 1)}
    return {(*r, rank.get(r[0])) for r in out}


def test_draw_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    words = [*(f"w{i}" for i in range(80)), "Ünï", "日本", "A", "b_c"]
    rows = [(i, " ".join(rng.choice(words, rng.integers(0, 60)))) for i in range(700)] + [(700, None), (701, ""), (702, "!?")]
    target = [" ".join(words[:30]), None, "w1 w2 w1"]
    docs = spark.createDataFrame([(*r, "c", 1) for r in rows], "doc_id long, text string, features string, rank int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = target_sampling.draw_like(docs, goal, percent=30).collect()
    assert len(found) == len(rows) and set(map(tuple, found)) == brute_draw(rows, target, 30, 20)
    assert target_sampling.draw_like(docs.limit(0), goal).count() == 0


def test_draw_of_repeated_rows_and_rows_without_id(spark):
    text = "same words " * 20
    docs = spark.createDataFrame([(1, text)] * 6 + [(None, text)] * 4, "doc_id long, text string")
    found = target_sampling.draw_like(docs, docs.limit(0), percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3] and len(found) == 10
    assert all(r["rank"] is None for r in found if r.doc_id is None)


def test_kth_key_and_ranks(spark):
    rng = np.random.default_rng(1)
    keys = [(int(a), int(b)) for a, b in zip(rng.integers(0, 5, 300), rng.integers(0, 90, 300))]
    table = spark.createDataFrame(keys, "a long, b long")
    for k in (1, 150, 300):
        assert target_sampling.kth_key(table, k, pivots=4) == sorted(keys)[k - 1]
    assert target_sampling.kth_key(table, 301, pivots=4) is None
    found = target_sampling.ranked(table, ["a", "b"]).orderBy("rank").collect()
    assert [(r.a, r.b) for r in found] == sorted(keys) and [r["rank"] for r in found] == list(range(1, 301))


def test_longer_runs_of_words_are_features(spark):
    said = target_sampling.word_lists(F.lit("One two THREE"))
    found = spark.range(1).select(target_sampling.word_buckets(said, 1000, 3)).first()[0]
    runs = ["one", "two", "three", "one two", "two three", "one two three"]
    assert found == [zlib.crc32(x.encode()) % 1000 for x in runs]
