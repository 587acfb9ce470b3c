"""URL filters: allow and block rules over hosts and path prefixes, by a sorted sweep.

A host's labels are reversed (``blog.example.org`` becomes ``org.example.blog``)
and joined with the path into one key, so everything a rule covers on a host is
one interval of keys. Rules that cover others nest like brackets. The sweep sorts
interval bounds and url keys together; at each opening bound the rule goes on top
of the active ones, at each closing bound the rule around it comes back on top.
A url is looked up once for its host and once for every parent domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import ascii_lower, partitions, read

DEFAULT_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Between host and path in a key (below every printable character), and above any key with a given prefix.
BREAK, TOP = "\x01", "\U0010ffff"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise(F.lit(""))
    return (ascii_lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules (verdict, host and path prefix) as rows: rule, verdict, host, path."""
    entries = [F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")) for verdict, rule in rules]
    typed = F.array(*entries) if entries else F.array().cast("array<struct<verdict:string,rule:string>>")
    return (spark.range(0, 1, 1, 1).select(F.explode(typed).alias("r")).select("r.*")
            .withColumn("host", ascii_lower(F.regexp_extract("rule", r"^([^/]*)", 1)))
            .withColumn("path", F.regexp_extract("rule", r"^[^/]*(.*)$", 1)))


def _key(host: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(BREAK), path)


def _bounds(rules: DataFrame) -> DataFrame:
    """Interval bounds (key, top): the rule on top of the active ones from that key on.

    Of rules with one host and path the blocking one counts. ``top`` is never
    null; its fields are, where no rule is active.
    """
    own = (rules.groupBy("host", "path")
           .agg(F.max(F.struct("verdict", "rule")).alias("v"))
           .select("host", "path", F.struct(F.length("v.rule").alias("size"), F.col("v.rule").alias("rule"),
                                            F.col("v.verdict").alias("verdict")).alias("top")))
    # The rule around another one has the same host and the longest shorter path prefix.
    shorter = (own.filter(F.length("path") > 0)
               .select("host", F.col("path").alias("inner"),
                       F.explode(F.sequence(F.lit(0), F.length("path") - 1)).alias("n"))
               .withColumn("path", F.expr("substring(inner, 1, n)")))
    around = (shorter.join(own, ["host", "path"]).groupBy("host", F.col("inner").alias("path"))
              .agg(F.max("top").alias("outer")))
    none = F.struct(F.lit(None).cast("int").alias("size"), F.lit(None).cast("string").alias("rule"),
                    F.lit(None).cast("string").alias("verdict"))
    both = own.join(around, ["host", "path"], "left").withColumn("key", _key(F.col("host"), F.col("path")))
    return (both.select("key", "top")
            .unionByName(both.select(F.concat("key", F.lit(TOP)).alias("key"),
                                     F.when(F.col("outer").isNull(), none).otherwise(F.col("outer")).alias("top"))))


def judge_urls(urls: DataFrame, rules: DataFrame, ids: Sequence[str] = ("page_id",), url: str = "url",
               default: str = "allow") -> DataFrame:
    """Judge every row's url: ids, host, path, rule and verdict.

    The longest fitting rule decides; without one, ``rule`` is null and the
    verdict is ``default``. Null urls and urls without ``://`` have an empty host
    and path. Repeated rows each keep their row; an empty table gives no rows.
    Other columns are ignored, whatever their names.

    Urls are dealt over the shuffle partitions by all their columns, so a host
    with a third of all urls is spread evenly; each partition sweeps its share
    together with the rule bounds.
    """
    names = [f"id{i}" for i in range(len(ids))]
    host, path = url_parts(F.col(f"`{url}`"))
    n = partitions(urls.sparkSession)
    rows = (urls.select(*[F.col(f"`{c}`").alias(a) for c, a in zip(ids, names)], host.alias("host"),
                        path.alias("path"))
            .groupBy(*names, "host", "path").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("share", F.pmod(F.xxhash64(*names, "host", "path"), F.lit(n))))
    labels = F.split("host", r"\.")
    probes = (rows.withColumn("skip", F.explode(F.sequence(F.lit(1), F.size(labels))))
              .withColumn("domain", F.array_join(F.expr(r"slice(split(host, '\\.'), skip, size(split(host, '\\.')))"), "."))
              .withColumn("key", _key(F.col("domain"), F.col("path"))).drop("skip", "domain"))
    bounds = (_bounds(rules).withColumn("share", F.explode(F.expr(f"sequence(0L, {n - 1}L)")))
              .withColumn("bound", F.lit(0)))
    sweep = Window.partitionBy("share").orderBy("key", "bound").rowsBetween(Window.unboundedPreceding, 0)
    found = (probes.withColumn("bound", F.lit(1)).unionByName(bounds, allowMissingColumns=True)
             .withColumn("top", F.last("top", ignorenulls=True).over(sweep))
             .filter(F.col("bound") == 1)
             .groupBy("share", *names, "host", "path").agg(F.max("top").alias("top"), F.first("copies").alias("copies")))
    return (found.withColumn("copy", F.explode(F.expr("sequence(1L, copies)")))
            .select(*[F.col(a).alias(c) for c, a in zip(ids, names)], "host", "path", F.col("top.rule").alias("rule"),
                    F.coalesce("top.verdict", F.lit(default)).alias("verdict")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every page's url under the default rules."""
    return judge_urls(read(spark, folder, "pages"), rule_table(spark, DEFAULT_RULES))
