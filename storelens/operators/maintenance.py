"""Schema healing, constraint audits and cascading deletes of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heal_orders(orders: DataFrame) -> DataFrame:
    """Bring a legacy orders table to the current shape.

    With only the legacy ``order_id`` column it is renamed to ``id``; with
    both, a null ``id`` is filled from ``order_id`` and the legacy column is
    dropped. Healing a healed table changes nothing.
    """
    cols = orders.columns
    if "order_id" not in cols:
        return orders
    if "id" not in cols:
        return orders.withColumnRenamed("order_id", "id")
    return orders.withColumn("id", F.coalesce(F.col("id"), F.col("order_id"))).drop("order_id")


def heal_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Drop the legacy line id and fill a missing item shop from its order.

    A shop that is neither null nor empty is kept; otherwise the shop of the
    order with that id is used, and orphan items keep what they had.
    """
    out = items.drop("line_id") if "line_id" in items.columns else items
    if "shop_domain" not in out.columns:
        return out
    parents = orders.select(F.col("id").alias("_oid"), F.col("shop_domain").alias("_order_shop")).dropDuplicates(["_oid"])
    missing = F.col("shop_domain").isNull() | (F.col("shop_domain") == "")
    joined = out.join(parents, out["order_id"] == parents["_oid"], "left")
    return joined.select(
        *[F.when(missing & F.col("_oid").isNotNull(), F.col("_order_shop")).otherwise(F.col("shop_domain")).alias(c)
          if c == "shop_domain" else F.col(c) for c in out.columns])
