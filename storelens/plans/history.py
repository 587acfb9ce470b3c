"""Reports over the stored history: stock and price over time, cover, and what price moves did to sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.values import instant_lit
from storelens.operators.keyed import pick_per_key
from storelens.operators.sales import VARIANT_KEY, inventory_activity

MONTH_STARTS = tuple(f"{year}-{month:02d}-01T00:00:00Z"
                     for year, months in ((2025, range(8, 13)), (2026, range(1, 6))) for month in months)


def of_shops(df: DataFrame, shops: Sequence[str] | None) -> DataFrame:
    """Rows of the named shops; all rows without names."""
    return df if shops is None else df.filter(F.col("shop_domain").isin(list(shops)))


def inventory_history(snapshots: DataFrame, shops: Sequence[str] | None = None) -> DataFrame:
    """Each variant's last snapshot of every UTC day, and the change since its previous day with one.

    Snapshots without a time have no day and are left out. A null price or stock
    stays null, and so do the changes beside it.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("captured_at") / 86400).cast("int"))
    rows = (of_shops(snapshots, shops).filter("captured_at IS NOT NULL")
            .select(*VARIANT_KEY, day.alias("day"), "id", "captured_at", "price", F.col("inventory_quantity").alias("stock")))
    daily = pick_per_key(rows, [*VARIANT_KEY, "day"], ["captured_at", "id"], columns=["captured_at", "price", "stock"])
    before = Window.partitionBy(*VARIANT_KEY).orderBy("day")
    return daily.select("*", (F.col("price") - F.lag("price").over(before)).cast("decimal(13,2)").alias("price_change"),
                        (F.col("stock").cast("long") - F.lag("stock").over(before)).alias("stock_change"))


def restock_forecast(snapshots: DataFrame, facts: DataFrame, as_of, window_days: int = 120,
                     shops: Sequence[str] | None = None) -> DataFrame:
    """How many days each variant's latest stock lasts at the pace of the trailing window.

    ``days_of_cover`` is null without known stock or without sales (no end in sight), and 0 for negative stock.
    """
    stock, sold = F.col("stock"), F.col("qty_sold_window")
    days = (F.when(stock.isNull() | (sold <= 0), None).when(stock < 0, 0.0)
            .otherwise(F.try_divide(stock.cast("double") * window_days, sold)))
    return (inventory_activity(of_shops(snapshots, shops), of_shops(facts, shops), as_of, window_days)
            .select(*VARIANT_KEY, "product_title", "variant_title", "stock", "captured_at", "qty_sold_window",
                    days.cast("double").alias("days_of_cover")))


def price_change_effects(snapshots: DataFrame, facts: DataFrame, window_days: int = 30) -> DataFrame:
    """Every price change between two snapshots of a variant, with the units sold before and after it.

    Units are differences of running totals: the edges of all windows are sorted
    in among the variant's sales, so the work grows with changes plus sales, not
    with their product.
    """
    order = Window.partitionBy(*VARIANT_KEY).orderBy("captured_at", "id")
    seen = snapshots.filter("price IS NOT NULL AND captured_at IS NOT NULL")
    changes = (seen.select(*VARIANT_KEY, F.col("id").alias("snapshot_id"), F.lag("price").over(order).alias("old_price"),
                           F.col("price").alias("new_price"), F.lag("captured_at").over(order).alias("old_seen_at"),
                           F.col("captured_at").alias("new_seen_at")).filter("old_price != new_price"))
    span = F.make_dt_interval(F.lit(window_days))
    edge = lambda at, before, after: F.struct(at.alias("at"), F.lit(before).alias("before"), F.lit(after).alias("after"))
    old, new = F.col("old_seen_at"), F.col("new_seen_at")
    edges = changes.select("*", F.inline(F.array(edge(old - span, -1, 0), edge(old, 1, 0), edge(new, 0, -1),
                                                 edge(new + span, 0, 1))))
    sales = (facts.filter("created_at IS NOT NULL").groupBy(*VARIANT_KEY, F.col("created_at").alias("at"))
             .agg(F.sum("quantity").alias("units")))
    # At equal times the edge comes first: a window includes its start and excludes its end.
    so_far = (Window.partitionBy(*VARIANT_KEY).orderBy("at", F.col("units").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    total = F.coalesce(F.sum("units").over(so_far), F.lit(0))
    return (edges.unionByName(sales, allowMissingColumns=True).withColumn("total", total).filter("snapshot_id IS NOT NULL")
            .groupBy(*changes.columns)
            .agg(F.sum(F.col("before") * F.col("total")).cast("long").alias("units_before"),
                 F.sum(F.col("after") * F.col("total")).cast("long").alias("units_after")))


def rule_backtest(snapshots: DataFrame, facts: DataFrame, cutoffs: Sequence[str] = MONTH_STARTS,
                  window_days: int = 30) -> DataFrame:
    """Apply the three pricing rules at past instants; compare units sold before and after, per shop and rule.

    A variant's state at a cutoff is its latest snapshot up to then. Only the
    last snapshot before each cutoff is kept, and it counts until the next one.
    """
    times = F.array_sort(F.array(*[instant_lit(c) for c in cutoffs]))
    span = F.make_dt_interval(F.lit(window_days))
    rows = (snapshots.select(*VARIANT_KEY, "id", "captured_at", "price", "inventory_quantity",
                             F.array_min(F.filter(times, lambda c: c >= F.col("captured_at"))).alias("since"))
            .filter("since IS NOT NULL"))
    last = pick_per_key(rows, [*VARIANT_KEY, "since"], ["captured_at", "id"], columns=["price", "inventory_quantity"])
    until = F.lead("since").over(Window.partitionBy(*VARIANT_KEY).orderBy("since"))
    held = (last.withColumn("until", until)
            .select(*VARIANT_KEY, "price", F.coalesce("inventory_quantity", F.lit(0)).alias("stock"), F.explode(F.filter(
                times, lambda c: (c >= F.col("since")) & (F.col("until").isNull() | (c < F.col("until"))))).alias("cutoff"))
            .filter("price > 0"))
    at = F.col("created_at")
    near = F.filter(times, lambda c: (at >= c - span) & (at < c + span))
    units = lambda when: F.coalesce(F.sum(F.when(when, F.col("quantity"))), F.lit(0)).cast("long")
    sold = (facts.select(*VARIANT_KEY, "created_at", "quantity", F.explode(near).alias("cutoff"))
            .groupBy(*VARIANT_KEY, "cutoff").agg(units(at < F.col("cutoff")).alias("before"),
                                                 units(at >= F.col("cutoff")).alias("after")))
    before, stock = F.col("before"), F.col("stock")
    rule = (F.when((before >= 3) & (stock > 10), "price_increase").when((before == 0) & (stock >= 20), "price_decrease")
            .when((stock < 3) & (before > 0), "restock_alert"))
    return (held.join(sold, [*VARIANT_KEY, "cutoff"], "left").fillna(0, ["before", "after"]).withColumn("type", rule)
            .filter("type IS NOT NULL").groupBy("cutoff", "shop_domain", "type")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("before").alias("units_before"),
                 F.sum("after").alias("units_after")))


def audit_rows(documents: DataFrame, stored: DataFrame, stored_id: str, entity: str) -> DataFrame:
    """One row per landed or stored id of a shop: missing, stale, not_landed or current.

    A stored row is stale if its shop-side update time is null or earlier than that of the newest landed document.
    """
    landed = (documents.filter("id IS NOT NULL").groupBy("shop_domain", "id")
              .agg(F.max("updated_at").alias("changed"), F.lit(True).alias("landed")))
    kept = stored.select("shop_domain", F.col(stored_id).alias("id"), F.col("updated_at_shop").alias("known"),
                         F.lit(True).alias("stored"))
    stale = F.col("changed").isNotNull() & (F.col("known").isNull() | (F.col("known") < F.col("changed")))
    finding = (F.when(F.col("stored").isNull(), "missing").when(F.col("landed").isNull(), "not_landed")
               .when(stale, "stale").otherwise("current"))
    return landed.join(kept, ["shop_domain", "id"], "full").select("shop_domain", F.lit(entity).alias("entity"), "id",
                                                                   finding.alias("finding"))


def audit_summary(rows: DataFrame) -> DataFrame:
    """Counts per shop and entity: landed, stored, missing, stale and not_landed ids."""
    finding = F.col("finding")
    of = lambda met: F.count_if(met)
    return rows.groupBy("shop_domain", "entity").agg(
        of(finding != "not_landed").alias("landed"), of(finding != "missing").alias("stored"),
        of(finding == "missing").alias("missing"), of(finding == "stale").alias("stale"),
        of(finding == "not_landed").alias("not_landed"))
