"""Sales facts from stored orders and lines, and the per-variant activity built on them.

The shop of a sale always comes from its order: lines are joined to orders on
the order id, and lines whose order is not stored drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.values import days_before
from storelens.operators.keyed import newest_first_nulls, pick_per_key

VARIANT_KEY = ["shop_domain", "variant_id"]


def sales_facts(order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Each stored line with its order's shop and creation time (inner match)."""
    orders = shop_orders.select(F.col("id").alias("order_id"), "shop_domain", "created_at")
    lines = order_items.select("order_id", "variant_id", "quantity")
    return (lines.join(orders, "order_id", "inner")
            .select("shop_domain", "order_id", "variant_id", "quantity", "created_at"))


def in_window(ts: str, as_of, days: int, *, strict: bool = False):
    """Times at or after (or strictly after) ``as_of - days``; later times count too."""
    cutoff = days_before(as_of, days)
    return F.col(ts) > cutoff if strict else F.col(ts) >= cutoff


def units_sold(facts: DataFrame, as_of, days: int, *, strict: bool = False) -> DataFrame:
    """Units per (shop, variant) over orders in the trailing window."""
    return (facts.filter(in_window("created_at", as_of, days, strict=strict))
            .groupBy(*VARIANT_KEY)
            .agg(F.sum("quantity").cast("long").alias("qty_sold")))


def last_sale(facts: DataFrame) -> DataFrame:
    """The latest order time of every variant ever sold, per shop."""
    return facts.groupBy(*VARIANT_KEY).agg(F.max("created_at").alias("last_sold_at"))


def sales_activity(facts: DataFrame, as_of, window_days: int) -> DataFrame:
    """Window units and all-time last sale per (shop, variant) in one pass.

    The window filter stays inside the conditional sum, because the last sale
    needs the whole history.
    """
    recent = in_window("created_at", as_of, window_days)
    return facts.groupBy(*VARIANT_KEY).agg(
        F.sum(F.when(recent, F.col("quantity"))).cast("long").alias("qty_sold_window"),
        F.max("created_at").alias("last_sold_at"),
    )


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot row of every (shop, variant), however old.

    Newest means the latest ``captured_at``, where a null time counts as newer
    than any time; ties go to the larger snapshot id.
    """
    cols = ["id", "shop_domain", "variant_id", "product_id", "price", "inventory_quantity",
            "captured_at", "product_title", "variant_title"]
    picked = pick_per_key(snapshots, VARIANT_KEY, [*newest_first_nulls("captured_at"), F.col("id")],
                          columns=cols)
    return picked.select(*cols)


def inventory_activity(snapshots: DataFrame, facts: DataFrame, as_of, window_days: int = 120) -> DataFrame:
    """Latest stock of each snapshotted variant beside its window units and last sale."""
    latest = latest_snapshots(snapshots)
    activity = sales_activity(facts, as_of, window_days)
    return (latest.join(activity, VARIANT_KEY, "left")
            .select(*VARIANT_KEY,
                    F.col("inventory_quantity").alias("stock"),
                    "captured_at",
                    F.coalesce("qty_sold_window", F.lit(0)).cast("long").alias("qty_sold_window"),
                    "last_sold_at",
                    "id", "product_id", "price", "product_title", "variant_title"))
