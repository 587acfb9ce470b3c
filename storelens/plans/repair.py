"""Repair of stored tables: apply the landed documents that incremental syncs passed over.

A document on a page that lands after its shop's cursor has moved past it is never taken by a sync. The
repair compares the newest copy of every landed document with the stored row, and
writes those that are missing or newer. It undoes no newer data, deletes nothing and moves no cursor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.values import is_finite_decimal
from storelens.operators.keyed import pick_per_key
from storelens.plans import sync
from storelens.sources import feeds
from storelens.sources.store import TableStore


def _order_problem() -> Column:
    total = F.col("total_price")
    return (F.when(F.col("updated_at").isNull(), "bad_time")
            .when(~(total.isNull() | (total == "") | is_finite_decimal(total)), "bad_total"))


def needed(documents: DataFrame, stored: DataFrame, stored_id: str) -> DataFrame:
    """The newest copy of each document (shop_domain, id) whose stored row is ``missing`` or ``stale``, as ``finding``."""
    newest = pick_per_key(documents.filter("id IS NOT NULL"), ["shop_domain", "id"], ["updated_at", "page_seq", "pos"])
    known = stored.select("shop_domain", F.col(stored_id).alias("id"), F.col("updated_at_shop").alias("_known"),
                          F.lit(True).alias("_stored"))
    finding = (F.when(F.col("_stored").isNull(), "missing")
               .when(F.col("updated_at").isNotNull() & (F.col("_known").isNull() | (F.col("_known") < F.col("updated_at"))),
                     "stale"))
    return (newest.join(known, ["shop_domain", "id"], "left").withColumn("finding", finding)
            .filter("finding IS NOT NULL").drop("_known", "_stored"))


def repair_tables(store: TableStore, as_of) -> DataFrame:
    """Repair order details, variants and products; per shop and entity: added, updated, rejected and stored rows.

    A document that can't be stored is rejected and put aside with the reason; no older copy takes its place.
    """
    orders = feeds.scan_orders(store.documents("order_feed")).withColumn("reject_reason", _order_problem())
    products = sync.product_rows(store.documents("product_feed")).select(
        "shop_domain", F.col("product_id").alias("id"), "title", F.col("updated_at_shop").alias("updated_at"), "page_seq",
        "pos", F.lit(None).cast("string").alias("reject_reason"))
    as_products = lambda docs: docs.select("shop_domain", F.col("id").alias("product_id"), "title",
                                           F.col("updated_at").alias("updated_at_shop"))
    jobs = [("orders", "order_details", orders, sync.ORDER_KEY, sync.ORDER_DETAIL_COLUMNS,
             lambda docs: sync.order_detail_rows(docs, as_of)),
            ("variants", "variants", sync.variant_documents(store.documents("variant_feed")), sync.VARIANT_KEY,
             sync.VARIANT_SYNC_COLUMNS, lambda docs: sync.variant_sync_rows(docs, as_of)),
            ("products", "products", products, sync.PRODUCT_KEY, ["title", "updated_at_shop"], as_products)]
    out = None
    for entity, table, documents, keys, columns, rows in jobs:
        found = store.write_side(f"repair_{entity}", needed(documents, store.read(table), keys[1]))
        store.write_side(f"quarantine_{entity}", found.filter("reject_reason IS NOT NULL"))
        fit = F.col("reject_reason").isNull()
        after = store.upsert(table, rows(found.filter(fit)), keys, update=columns)
        done = found.groupBy("shop_domain").agg(F.count_if(fit & (F.col("finding") == "missing")).alias("added"),
                                                F.count_if(fit & (F.col("finding") == "stale")).alias("updated"),
                                                F.count_if(~fit).alias("rejected"))
        counts = (after.groupBy("shop_domain").agg(F.count(F.lit(1)).alias("stored")).join(done, "shop_domain", "full")
                  .fillna(0).select("shop_domain", F.lit(entity).alias("entity"), "added", "updated", "rejected", "stored"))
        out = counts if out is None else out.union(counts)
    out = store.write_side("repair_report", out)
    store.commit()
    return out
