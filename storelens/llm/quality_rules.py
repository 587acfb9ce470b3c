"""Quality rules: an ordered list of readable threshold rules learned from labelled documents.

Each document is described by a few statistics of its words and lines. Rules
that find low quality are learned by sequential covering: a rule grows one
threshold at a time while that raises its precision on the labelled rows, is
pruned on rows held back for that purpose, and the rows it covers are then set
aside for the next rule. The finished list is one Spark conditional expression.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read, stored, unused, words

# Counts per document, and the statistics that rules may test; of equally good thresholds the first listed one wins.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS = ("symbols_per_word", "shouts_per_word", "repeat_share", "dup_lines_share", "distinct_share",
              "capitals_share", "digits_share", "mean_word_chars")


@dataclass(frozen=True)
class Literal:
    """One threshold: the statistic is at least (or else below) a value."""

    statistic: str
    at_least: bool
    value: float

    def column(self) -> Column:
        c = F.col(self.statistic)
        return c >= self.value if self.at_least else c < self.value

    def met(self, row: dict) -> bool:
        return (row[self.statistic] >= self.value) == self.at_least


@dataclass(frozen=True)
class Training:
    """Limits of the learner.

    ``sample`` bounds the labelled rows it reads (the ones with the smallest
    hashed ids); ``bins`` is the number of thresholds tried per statistic.
    A rule is kept if at least ``precision`` of the held-back rows it covers,
    and ``support`` rows in all, are of low quality.
    """

    sample: int = 4000
    bins: int = 24
    literals: int = 3
    rules: int = 8
    support: int = 6
    precision: float = 0.9


# Columns that the counts pass through.
STEPS = ("_words", "_lines", "_n_lines", "_shouts", "_capitals", "_digits", "_distinct", "_windows", "_again")


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol, line and repetition counts, and the statistics, of each whole text.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    more than once in the text. A null text counts as empty; empty texts have
    zero counts and statistics. Columns of the input that bear one of these
    names are replaced. All work stays in the row, whatever its length.
    """
    aside = {c: unused(f"_input{c}", docs) for c in docs.columns if c.lower() in STEPS}
    docs = docs.withColumnsRenamed(aside)
    body = F.coalesce(F.col(f"`{aside.get(text, text)}`"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    kept = lambda pattern: F.length(F.regexp_replace(body, pattern, "")).cast("long")
    df = docs.withColumns({
        "_words": words(body), "_lines": lines, "n_symbols": kept(r"[^#*$%&|<>]+"), "_shouts": kept("[^!]+"),
        "_capitals": kept(r"\P{Lu}+"), "_digits": kept("[^0-9]+")})
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_distinct": F.size(F.array_distinct("_words")),
        # Hashes of the three-word windows with their positions, equal ones side by side.
        "_windows": F.expr("""sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)),
            (w, i) -> struct(xxhash64(w, get(_words, i + 1), get(_words, i + 2)) AS h, i AS i)))""")})
    df = df.withColumn("_again", F.expr("""sort_array(transform(filter(_windows,
        (w, i) -> coalesce(w.h = get(_windows, i + 1).h, false) OR coalesce(w.h = get(_windows, i - 1).h, false)),
        w -> w.i))"""))
    # Each repeated window covers three words, less what the next one covers again.
    df = df.withColumn("n_repeat_words", F.expr("""aggregate(transform(_again,
        (p, i) -> least(3, coalesce(get(_again, i + 1) - p, 3))), 0L, (a, b) -> a + b)"""))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return df.withColumns({
        "mean_word_chars": share(F.col("word_chars"), F.col("n_words")),
        "symbols_per_word": share(F.col("n_symbols"), F.col("n_words")),
        "shouts_per_word": share(F.col("_shouts"), F.col("n_words")),
        "capitals_share": share(F.col("_capitals"), F.col("word_chars")),
        "digits_share": share(F.col("_digits"), F.col("word_chars")),
        "distinct_share": share(F.col("_distinct"), F.col("n_words")),
        "dup_lines_share": share(F.col("n_dup_lines"), F.col("_n_lines")),
        "repeat_share": share(F.col("n_repeat_words"), F.col("n_words")),
    }).drop(*STEPS).withColumnsRenamed({held: c for c, held in aside.items()})


def labelled_statistics(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """Statistics of a bounded sample of labelled documents: low (1 or 0), held_back and the statistics.

    At most ``sample`` labelled ids, so small enough to send everywhere.
    Labels without an id or a quality, and ids that contradict themselves, are left out.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
              .filter("quality = _most").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return (text_counts(rows)
            .select((F.col("quality") == 0).cast("int").alias("low"),
                    (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("held_back"), *STATISTICS))


def _covered(rows: Sequence[dict], rule: Sequence[Literal]) -> list[dict]:
    return [r for r in rows if all(x.met(r) for x in rule)]


def _histograms(rows: Sequence[dict], cuts: dict[str, list[float]]) -> dict[str, list[tuple[int, int]]]:
    """For each statistic, (low, all) counts of the rows between its cuts."""
    out = {}
    for name, at in cuts.items():
        low, n = [0] * (len(at) + 1), [0] * (len(at) + 1)
        for r in rows:
            place = bisect_right(at, r[name])
            low[place] += r["low"]
            n[place] += 1
        out[name] = list(zip(low, n))
    return out


def _best_literal(histograms, cuts, support: int) -> tuple[Literal | None, float]:
    """The threshold whose side is purest in low quality (Laplace estimate), larger sides first among equals."""
    best, score = None, (0.0, 0)
    for name, bins in histograms.items():
        for b, cut in enumerate(cuts[name]):
            for at_least, side in ((True, bins[b + 1:]), (False, bins[:b + 1])):
                low, n = sum(x for x, _ in side), sum(y for _, y in side)
                now = (round((low + 1) / (n + 2), 3), low)
                if low >= support and now > score:
                    best, score = Literal(name, at_least, cut), now
    return best, score[0]


def _precision(rows: Sequence[dict], rule: Sequence[Literal]) -> tuple[float, int]:
    found = _covered(rows, rule)
    low = sum(r["low"] for r in found)
    return (low / len(found) if found else 0.0), low


def learn_rules(rows: DataFrame, training: Training = Training()) -> list[list[Literal]]:
    """Learn the decision list from labelled statistics; empty if no rule is precise enough.

    The labelled rows, at most ``training.sample`` of ten numbers each, are fetched once;
    growing and pruning on them takes no Spark jobs.
    """
    spread = rows.agg(*[F.percentile_approx(c, [i / training.bins for i in range(1, training.bins)], 2000).alias(c)
                        for c in STATISTICS]).first()
    cuts = {c: sorted(set(spread[c] or [])) for c in STATISTICS}
    fetched = [r.asDict() for r in rows.limit(training.sample).collect()]
    grow, hold = [r for r in fetched if not r["held_back"]], [r for r in fetched if r["held_back"]]
    found: list[list[Literal]] = []
    while len(found) < training.rules:
        rule: list[Literal] = []
        purity, inside = 0.0, grow
        while len(rule) < training.literals:
            literal, now = _best_literal(_histograms(inside, cuts), cuts, training.support)
            if literal is None or now <= purity + 0.005:
                break
            rule, purity, inside = [*rule, literal], now, _covered(inside, [literal])
        if not rule:
            break
        # Prune: drop trailing thresholds while the held-back rows say that costs no precision.
        score, hits = _precision(hold, rule)
        while len(rule) > 1 and (shorter := _precision(hold, rule[:-1]))[0] >= score:
            rule, (score, hits) = rule[:-1], shorter
        if score < training.precision or hits < training.support // 3:
            break
        found.append(rule)
        grow, hold = ([r for r in part if not all(x.met(r) for x in rule)] for part in (grow, hold))
    return found


def first_rule(rules: Sequence[Sequence[Literal]]) -> Column:
    """Number (from 1) of the first rule that a row meets; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for literal in rule:
            met = met & literal.column()
        out = F.when(met, F.lit(number)).otherwise(out)
    return out


def judge_quality(docs: DataFrame, rules: Sequence[Sequence[Literal]], min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """Add counts, ``base_failed``, ``rule`` (number of the first rule met) and ``kept`` to every document.

    A document fails the base check if it has too few words or too many of them
    repeat. It is kept if it passes and no learned rule finds it. Null and empty
    texts fail; repeated rows are judged alike; an empty table stays empty.
    """
    return (text_counts(docs)
            .withColumn("base_failed", (F.col("n_words") < min_words)
                        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
            .withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good(docs: DataFrame, rules: Sequence[Sequence[Literal]]) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns.

    The row number keeps the optimizer from moving the filter below the counts,
    where it would work them out once for every mention.
    """
    judged = judge_quality(docs.withColumns({f"_in{i}": F.col(f"`{c}`") for i, c in enumerate(docs.columns)}), rules)
    return (judged.withColumn("_row", F.monotonically_increasing_id()).filter("_row >= 0 AND kept")
            .select(*[F.col(f"_in{i}").alias(c) for i, c in enumerate(docs.columns)]))


def trained_rules(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> list[list[Literal]]:
    """Rules learned from a bounded sample of the labelled documents."""
    return learn_rules(stored(labelled_statistics(docs, labels, training.sample), "quality-statistics"), training)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, by rules learned from the labels beside it."""
    docs = read(spark, folder, "documents")
    judged = judge_quality(docs, trained_rules(docs, read(spark, folder, "labels")))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "rule")
