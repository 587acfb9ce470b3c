"""Secret scans: find credentials in texts and tell live ones from widely copied examples.

Patterns propose candidates. The hash of each candidate's value is counted over
the whole corpus by distinct repositories and owners: a value that many owners
carry is a documentation example, one that only a few carry looks live. Values
without a telling prefix or name count as secrets only if they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read, stored, unused

# Kind, pattern, group that holds the value, and its least length.
NAMED = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
)
# Long runs that mix digits with both cases or with capitals alone: secrets only if few owners have them.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])"
                    r"(?:(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}|[A-Z0-9]{24,}(?![A-Za-z0-9+/_-]))", 0, 24)
KINDS = tuple(k for k, *_ in NAMED) + (OPAQUE[0],)
BLOCK = 128  # matches put in place together
SPAN = "array<struct<start:int,kind:int,end:int,value:bigint,size:int>>"


def _spans(text: Column, number: int, pattern: str, group: int, least: int) -> Column:
    """Matches of one pattern, left to right: start, kind number, end (code points), value hash and value length.

    The pieces between matches give the positions, so the text is searched in
    place and only texts with a match are taken apart. Matches are placed within
    their block first, then blocks within the text, since growing one long list
    match by match would copy it each time.
    """
    pieces, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.transform(pieces, F.length).alias("gap"), F.transform(hits, F.length).alias("size"),
                         values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def step(acc, s):
        begin = acc["at"] + s["gap"]
        end = begin + F.coalesce(s["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"),
                        F.xxhash64(s["value"]).alias("value"), F.length(s["value"]).alias("size"))
        return F.struct(end.alias("at"), F.when(F.length(s["value"]) >= least, F.concat(acc["out"], F.array(span)))
                        .otherwise(acc["out"]).alias("out"))

    def move(span, by):
        return F.struct((span["start"] + by).alias("start"), span["kind"].alias("kind"), (span["end"] + by).alias("end"),
                        span["value"].alias("value"), span["size"].alias("size"))

    # The list of one binds the steps to a name, so that they are worked out once and not for every block.
    blocks = F.transform(F.array(steps), lambda s: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(s) - 1) / BLOCK).cast("int")),
        lambda i: F.aggregate(F.slice(s, i * BLOCK + 1, F.lit(BLOCK)), start, step)))[0]
    placed = F.aggregate(
        blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out")),
        lambda acc, b: F.struct((acc["at"] + b["at"]).alias("at"), F.concat(
            acc["out"], F.array(F.transform(b["out"], lambda span: move(span, acc["at"])))).alias("out")),
        lambda acc: acc["out"])
    found = F.flatten(placed)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def candidates(text: Column) -> tuple[Column, Column]:
    """Spans of the named kinds and opaque spans of a text (null: none)."""
    body = F.coalesce(text, F.lit(""))
    named = F.concat(*[_spans(body, i, *rest) for i, (_, *rest) in enumerate(NAMED)])
    return F.array_sort(named), _spans(body, len(NAMED), *OPAQUE[1:])


def owner_counts(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners per candidate value (columns value, repository, owner).

    Equal triples shrink to one in every task before the shuffle, so a value
    that a third of all documents repeat stays a few rows.
    """
    by_repository = found.select("value", "owner", "repository").distinct()
    by_owner = by_repository.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
    return by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))


def scan_secrets(docs: DataFrame, ids: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "source", max_owners: int = 5) -> DataFrame:
    """One row per document: id, ``spans`` found and ``copied`` ones among them.

    ``spans`` holds every named candidate and the opaque ones that at most
    ``max_owners`` owners have and that overlap no named one, by start, then
    kind. ``copied`` are those that more owners have. Null texts have no spans;
    a null owner counts as one owner; repeated rows keep a row each. Other
    columns are ignored, whatever their names.
    """
    named, opaque = candidates(F.col(f"`{text}`"))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{ids}`").alias("id"),
                              F.coalesce(F.col(f"`{owner}`").cast("string"), F.lit("")).alias("owner"),
                              F.coalesce(F.col(f"`{repository}`").cast("string"), F.lit("")).alias("repository"),
                              named.alias("named"), opaque.alias("opaque")), "secret-candidates")
    free = F.filter("opaque", lambda o: ~F.exists("named", lambda n: (n["start"] < o["end"]) & (o["start"] < n["end"])))
    each = rows.select("row", "owner", "repository", F.explode(F.concat("named", free)).alias("span"))
    counts = owner_counts(each.select(F.col("span.value").alias("value"), "owner", "repository"))
    judged = (each.select("row", "span", F.col("span.value").alias("value")).join(counts, "value")
              .withColumn("common", F.col("owners") > max_owners)
              .filter((F.col("span.kind") < len(NAMED)) | ~F.col("common"))
              .groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans"),
                                  F.sort_array(F.collect_list(F.when(F.col("common"), F.col("span")))).alias("copied")))
    empty = F.array().cast(SPAN)
    return (rows.select("row", "id").join(judged, "row", "left")
            .select(F.col("id").alias(ids), F.coalesce("spans", empty).alias("spans"),
                    F.coalesce("copied", empty).alias("copied")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` (columns doc_id, text, source and any others) by a mark.

    Values that many owners carry are examples and stay readable. Texts without
    a candidate pass through untouched; only the others are joined with the
    verdicts. Row count and columns stay as they are.
    """
    some = F.lit(False)
    for _, pattern, *_ in (*NAMED, OPAQUE):
        some = some | F.coalesce(F.col("text").rlike(pattern), F.lit(False))
    suspects = docs.filter(some)
    key, row, spans = F.struct(F.col("doc_id"), F.xxhash64("text")), unused("_key", docs), unused("_spans", docs)
    found = (scan_secrets(suspects.select(key.alias("key"), "text", "source"), ids="key")
             .select(F.col("key").alias(row), F.array_except("spans", "copied").alias(spans)).dropDuplicates([row]))
    begin = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))

    def cut(acc, s):
        fresh = s["start"] + 1 >= acc["at"]
        kept = F.substr("text", acc["at"], s["start"] + 1 - acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"] + 1).alias("at"),
                        F.when(fresh, F.concat(acc["out"], kept, F.lit(mark))).otherwise(acc["out"]).alias("out"))

    clean = F.aggregate(spans, begin, cut, lambda acc: F.concat(acc["out"], F.substr("text", acc["at"])))
    hidden = (suspects.withColumn(row, key).join(found, row, "left")
              .withColumn("text", F.coalesce(clean, F.col("text"))).select(docs.columns))
    return docs.filter(~some).unionByName(hidden)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the named spans, and all spans."""
    found = scan_secrets(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    named = F.filter("spans", lambda s: s["kind"] < len(NAMED))
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(span_text(named), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"),
                        span_text(F.col("copied")).alias("copied"))
