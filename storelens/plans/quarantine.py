"""Validation of landed feeds: every page or document a strict load would reject, with the reason.

Page reasons (``pos`` null): ``not_json`` (the body does not parse),
``api_error`` (it carries an ``errors`` member), ``no_member`` (it parses but
lacks its array; account pages may hold a shop object instead). Document
reasons: ``missing_id``, ``bad_time`` (a created or updated time that is not
ISO date-time text), ``bad_price`` (variant prices that are not finite
decimals) and ``bad_total`` (order totals that are not decimals).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.values import ISO_INSTANT_PATTERN, is_finite_decimal
from storelens.sources import feeds

# Envelope member of each feed.
MEMBERS = {"order_feed": "orders", "product_feed": "products", "variant_feed": "variants",
           "account_feed": "customers"}

RESULT_COLUMNS = ["feed", "shop_domain", "page_seq", "pos", "sub_pos", "reason"]


def _page_rejects(feed: str, pages: DataFrame) -> DataFrame:
    p = feeds.parsed(pages)
    member = feeds.member(MEMBERS[feed], "array<variant>")
    has_errors = feeds.member("errors").isNotNull()
    shop_ok = F.schema_of_variant(feeds.member("shop")).startswith("OBJECT") \
        if feed == "account_feed" else F.lit(False)
    reason = (F.when(feeds.not_json(), F.lit("not_json"))
              .when(has_errors, F.lit("api_error"))
              .when(member.isNull() & ~F.coalesce(shop_ok, F.lit(False)), F.lit("no_member")))
    return (p.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(F.lit(feed).alias("feed"), "shop_domain", "page_seq", F.lit(None).cast("int").alias("pos"),
                    F.lit(None).cast("int").alias("sub_pos"), "reason", "body"))


def _bad_time(doc, path):
    text = F.try_variant_get(doc, f"$.{path}", "string")
    return text.isNotNull() & ~text.rlike(ISO_INSTANT_PATTERN)


def _document_rejects(feed: str, pages: DataFrame) -> DataFrame:
    d = feeds.documents(pages, MEMBERS[feed])
    doc = F.col("doc")
    checks = [
        ("missing_id", F.try_variant_get(doc, "$.id", "bigint").isNull()),
        ("bad_time", _bad_time(doc, "created_at") | _bad_time(doc, "updated_at")),
    ]
    if feed == "variant_feed":
        price = F.try_variant_get(doc, "$.price", "string")
        checks.append(("bad_price", price.isNotNull() & ~is_finite_decimal(price)))
    if feed == "order_feed":
        total = F.try_variant_get(doc, "$.total_price", "string")
        checks.append(("bad_total", total.isNotNull() & (total != "") & ~is_finite_decimal(total)))
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    out = d.select("shop_domain", "page_seq", "pos", F.to_json(doc).alias("body"),
                   F.explode(F.array_compact(reasons)).alias("reason"))
    out = out.select(F.lit(feed).alias("feed"), "shop_domain", "page_seq", "pos",
                     F.lit(None).cast("int").alias("sub_pos"), "reason", "body")
    if feed == "product_feed":
        nested = feeds.nested_variants(pages)
        price = F.try_variant_get(F.col("doc"), "$.price", "string")
        bad = nested.filter(price.isNotNull() & (price != "") & ~is_finite_decimal(price)).select(
            F.lit(feed).alias("feed"), "shop_domain", "page_seq", F.col("product_pos").alias("pos"),
            F.col("variant_pos").alias("sub_pos"), F.lit("bad_price").alias("reason"),
            F.to_json(F.col("doc")).alias("body"))
        out = out.unionByName(bad)
    return out


def rejected_items(order_feed: DataFrame, product_feed: DataFrame, variant_feed: DataFrame,
                   account_feed: DataFrame) -> DataFrame:
    """All rejected pages and documents with the rejected text in ``body``."""
    feeds_by_name = {"order_feed": order_feed, "product_feed": product_feed, "variant_feed": variant_feed,
                     "account_feed": account_feed}
    out = None
    for name, pages in feeds_by_name.items():
        part = _page_rejects(name, pages).unionByName(_document_rejects(name, pages))
        out = part if out is None else out.unionByName(part)
    return out


def feed_quarantine(order_feed: DataFrame, product_feed: DataFrame, variant_feed: DataFrame,
                    account_feed: DataFrame) -> DataFrame:
    """One row per rejected item and reason."""
    return rejected_items(order_feed, product_feed, variant_feed, account_feed).select(*RESULT_COLUMNS)


def write_quarantine(rejected: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write rejected items with their text to ``folder``, partitioned by feed; count them per feed and shop."""
    rejected.write.mode("errorifexists").partitionBy("feed").parquet(os.path.join(folder, "items"))
    stored = rejected.sparkSession.read.parquet(os.path.join(folder, "items"))
    counts = stored.groupBy("feed", "shop_domain").agg(F.count(F.lit(1)).alias("rejections"))
    counts.write.mode("errorifexists").parquet(os.path.join(folder, "counts"))
    return stored, rejected.sparkSession.read.parquet(os.path.join(folder, "counts"))
