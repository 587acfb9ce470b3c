"""Dashboard reports over stored orders, lines and snapshots, for all shops at once.

Each report is a lazy plan. Counts are per shop and every registered shop gets
a row, zeros included. Top-k lists are ranked within each shop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.pricing import reprice
from storelens.functions.values import days_before, in_range, instant_lit, whole_days_between
from storelens.operators.keyed import newest_first_nulls, pick_per_key
from storelens.operators.sales import (VARIANT_KEY, in_window, inventory_activity, latest_snapshots,
                                       units_sold)


@dataclass(frozen=True)
class SlowMoverParams:
    """Slow-mover thresholds; values outside the ranges the dashboard accepts raise an error."""

    window_days: int = 120
    min_stock: int = 20
    inactivity_days: int = 60
    discount_pct: int = -5
    max_sales: int = 1

    def __post_init__(self):
        in_range("window_days", self.window_days, 30, 365)
        for name in ("min_stock", "inactivity_days", "max_sales"):
            in_range(name, getattr(self, name), 0)


# Preset values offered by the dashboard for each slow-mover threshold.
PRESET_WINDOW_DAYS = [120, 180, 270, 365]
PRESET_MIN_STOCK = [10, 20, 50]
PRESET_INACTIVITY_DAYS = [30, 60, 120]
PRESET_MAX_SALES = [0, 1, 2, 5]


def rank_within_shop(df: DataFrame, value: str, k: int, tie: str = "variant_id") -> DataFrame:
    """Rows ranked 1..k per shop by ``value`` descending, then ``tie`` ascending.

    ``row_number() <= k`` lets Spark cut each shop to k rows inside every map
    task before the shuffle, so a very large shop never sends all its rows to
    one task.
    """
    w = Window.partitionBy("shop_domain").orderBy(F.col(value).desc(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def slow_movers(snapshots: DataFrame, facts: DataFrame, as_of,
                params: SlowMoverParams = SlowMoverParams()) -> DataFrame:
    """Well-stocked variants that barely sell, with a suggested marked-down price.

    A variant qualifies when its latest stock is at least ``min_stock`` (null
    never qualifies), its window units are at most ``max_sales``, and it has
    never sold or last sold at least ``inactivity_days`` whole days ago.
    Ordered by stock descending, then last sale ascending with never-sold first.
    """
    p = params
    act = inventory_activity(snapshots, facts, as_of, p.window_days)
    days = whole_days_between(F.col("last_sold_at"), instant_lit(as_of))
    out = (act.withColumn("days_since_last_sale", days)
           .filter((F.col("stock") >= p.min_stock)
                   & (F.col("qty_sold_window") <= p.max_sales)
                   & (F.col("last_sold_at").isNull() | (F.col("days_since_last_sale") >= p.inactivity_days))))
    return (out.select(
        *VARIANT_KEY, "product_id",
        F.col("price").alias("current_price"),
        "stock", "captured_at", "last_sold_at", "days_since_last_sale", "qty_sold_window",
        "product_title", "variant_title",
        F.lit("price_decrease").alias("action_type"),
        F.lit(p.discount_pct).cast("int").alias("discount_pct"),
        reprice(F.col("price"), p.discount_pct).alias("suggested_price"),
    ).orderBy(F.col("stock").desc_nulls_last(), F.col("last_sold_at").asc_nulls_first(),
              F.col("shop_domain"), F.col("variant_id")))


def _level(value, thresholds, *, at_least: bool) -> F.Column:
    """How many of the sorted preset thresholds a value meets (>= each, or <= each from the top)."""
    met = [(value >= t) if at_least else (value <= t) for t in thresholds]
    return sum((F.when(m, 1).otherwise(0) for m in met), F.lit(0))


def slow_mover_presets(snapshots: DataFrame, facts: DataFrame, as_of) -> DataFrame:
    """Slow-mover counts and stock for every preset combination and shop, in one pass.

    Each variant's activity is computed once, with window units for all four
    preset windows side by side. A variant then falls into one bucket per
    window: how many stock presets it meets, how many sales caps it stays
    under, and how many inactivity presets it meets. Buckets are counted per
    shop and window (a handful of groups per shop), and only that small table
    is expanded to the 144 combinations, so the work grows with the variants
    and not with variants times combinations.
    """
    windows = PRESET_WINDOW_DAYS
    latest = latest_snapshots(snapshots)
    act = facts.groupBy(*VARIANT_KEY).agg(
        *[F.sum(F.when(in_window("created_at", as_of, w), F.col("quantity"))).cast("long").alias(f"u{w}")
          for w in windows],
        F.max("created_at").alias("last_sold_at"))
    base = (latest.join(act, VARIANT_KEY, "left")
            .select("shop_domain", F.col("inventory_quantity").alias("stock"),
                    *[F.coalesce(f"u{w}", F.lit(0)).alias(f"u{w}") for w in windows],
                    whole_days_between(F.col("last_sold_at"), instant_lit(as_of)).alias("days"))
            .filter(F.col("stock") >= min(PRESET_MIN_STOCK)))
    per_window = base.select(
        "shop_domain", "stock", "days",
        F.explode(F.array(*[F.struct(F.lit(w).alias("window_days"), F.col(f"u{w}").alias("units"))
                            for w in windows])).alias("w")).select("shop_domain", "stock", "days", "w.*")
    never = F.col("days").isNull()
    buckets = per_window.select(
        "shop_domain", "window_days", "stock",
        _level(F.col("stock"), PRESET_MIN_STOCK, at_least=True).alias("stock_level"),
        _level(F.col("units"), PRESET_MAX_SALES, at_least=False).alias("sales_level"),
        F.when(never, F.lit(len(PRESET_INACTIVITY_DAYS)))
         .otherwise(_level(F.col("days"), PRESET_INACTIVITY_DAYS, at_least=True)).alias("idle_level"))
    counted = buckets.groupBy("shop_domain", "window_days", "stock_level", "sales_level", "idle_level").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("stock").cast("long")).alias("units_on_hand"))
    combos = [F.struct(F.lit(ms).alias("min_stock"), F.lit(i + 1).alias("need_stock"),
                       F.lit(ia).alias("inactivity_days"), F.lit(j + 1).alias("need_idle"),
                       F.lit(mx).alias("max_sales"), F.lit(len(PRESET_MAX_SALES) - k).alias("need_sales"))
              for i, ms in enumerate(PRESET_MIN_STOCK)
              for j, ia in enumerate(PRESET_INACTIVITY_DAYS)
              for k, mx in enumerate(PRESET_MAX_SALES)]
    expanded = counted.select("*", F.explode(F.array(*combos)).alias("c"))
    qualifies = ((F.col("stock_level") >= F.col("c.need_stock")) & (F.col("sales_level") >= F.col("c.need_sales"))
                 & (F.col("idle_level") >= F.col("c.need_idle")))
    totals = expanded.groupBy("shop_domain", "window_days", "c.min_stock", "c.inactivity_days", "c.max_sales").agg(
        F.sum(F.when(qualifies, F.col("n"))).alias("slow_movers"),
        F.sum(F.when(qualifies, F.col("units_on_hand"))).alias("stock_units"))
    # Every shop with a snapshot gets all 144 rows, zeros included.
    grid = (snapshots.select("shop_domain").distinct()
            .select("shop_domain", F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days"))
            .select("shop_domain", "window_days", F.explode(F.array(*combos)).alias("c"))
            .select("shop_domain", "window_days", "c.min_stock", "c.inactivity_days", "c.max_sales"))
    return (grid.join(totals, ["shop_domain", "window_days", "min_stock", "inactivity_days", "max_sales"], "left")
            .select("shop_domain",
                    F.col("window_days").cast("int"), F.col("min_stock").cast("int"),
                    F.col("inactivity_days").cast("int"), F.col("max_sales").cast("int"),
                    F.coalesce("slow_movers", F.lit(0)).cast("long").alias("slow_movers"),
                    F.coalesce("stock_units", F.lit(0)).cast("long").alias("stock_units")))


def top_sellers(facts: DataFrame, snapshots: DataFrame, as_of, window_days: int = 120, k: int = 10) -> DataFrame:
    """Per shop, the k variants with most window units, titled from their latest snapshot.

    Only the ranked rows need titles, so snapshots are first narrowed to those
    variants by a join (broadcast at run time when the ranked set is small) and
    the latest row is picked among the matches only.
    """
    window_days = in_range("window_days", window_days, 30, 365)
    ranked = rank_within_shop(units_sold(facts, as_of, window_days), "qty_sold", k)
    matched = snapshots.join(ranked.select(*VARIANT_KEY), VARIANT_KEY, "left_semi")
    titles = pick_per_key(matched, VARIANT_KEY, [*newest_first_nulls("captured_at"), F.col("id")],
                          columns=["product_title", "variant_title"])
    return (ranked.join(titles, VARIANT_KEY, "left")
            .select("shop_domain", F.col("rank").cast("int"), "variant_id", "qty_sold",
                    "product_title", "variant_title"))


def top_sellers_legacy(facts: DataFrame, as_of, days: int = 60, k: int = 10) -> DataFrame:
    """The older dashboard's top list: strict window edge and no titles."""
    ranked = rank_within_shop(units_sold(facts, as_of, days, strict=True), "qty_sold", k)
    return ranked.select("shop_domain", F.col("rank").cast("int"), "variant_id", "qty_sold")


def _per_shop(shops: DataFrame, *counts: DataFrame) -> DataFrame:
    """Left-join per-shop counts onto registered shops, zeros where a shop has none."""
    out = shops.select("shop_domain").distinct()
    names = []
    for c in counts:
        out = out.join(c, "shop_domain", "left")
        names += [n for n in c.columns if n != "shop_domain"]
    return out.select("shop_domain", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])


def _distinct_variants(facts: DataFrame, name: str, cond=None) -> DataFrame:
    df = facts if cond is None else facts.filter(cond)
    # Distinct (shop, variant) pairs first: partial aggregation keeps a hot
    # shop from sending every sale to one task.
    return df.select(*VARIANT_KEY).distinct().groupBy("shop_domain").agg(F.count(F.lit(1)).alias(name))


def order_counts(shops: DataFrame, shop_orders: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Stored orders per registered shop, all-time and in the trailing window."""
    counts = shop_orders.groupBy("shop_domain").agg(
        F.count(F.lit(1)).alias("orders_total"),
        F.count(F.when(in_window("created_at", as_of, days), 1)).alias("orders_recent"))
    return _per_shop(shops, counts)


def snapshot_counts(shops: DataFrame, snapshots: DataFrame, as_of, recent_days: int = 2) -> DataFrame:
    """Snapshot rows per registered shop, all and strictly newer than ``recent_days``."""
    counts = snapshots.groupBy("shop_domain").agg(
        F.count(F.lit(1)).alias("snapshots_total"),
        F.count(F.when(in_window("captured_at", as_of, recent_days, strict=True), 1)).alias("snapshots_recent"))
    return _per_shop(shops, counts)


def distinct_variants_sold(shops: DataFrame, facts: DataFrame, as_of, days: int = 120) -> DataFrame:
    """Different variants sold per registered shop, in the window and ever."""
    pairs = facts.groupBy(*VARIANT_KEY).agg(F.max(in_window("created_at", as_of, days).cast("int")).alias("w"))
    counts = pairs.groupBy("shop_domain").agg(
        F.count(F.when(F.col("w") == 1, 1)).alias("variants_sold_window"),
        F.count(F.lit(1)).alias("variants_sold_all_time"))
    return _per_shop(shops, counts)


def approx_distinct_variants_sold(shops: DataFrame, facts: DataFrame, as_of, days: int = 120,
                                  rsd: float = 0.01) -> DataFrame:
    """Estimated different variants sold per registered shop in the window.

    Uses a HyperLogLog++ sketch per shop, so a very large shop costs a fixed
    amount of memory instead of a set of all its variants. ``rsd`` is the
    relative standard deviation of the estimate.
    """
    est = (facts.filter(in_window("created_at", as_of, days))
           .groupBy("shop_domain")
           .agg(F.approx_count_distinct("variant_id", rsd).cast("double").alias("variants_sold_est")))
    return (shops.select("shop_domain").distinct().join(est, "shop_domain", "left")
            .select("shop_domain", F.coalesce("variants_sold_est", F.lit(0.0)).alias("variants_sold_est")))


def dashboard_metrics(shops: DataFrame, shop_orders: DataFrame, facts: DataFrame, snapshots: DataFrame,
                      as_of, window_days: int = 120) -> DataFrame:
    """Headline counts per registered shop: stored orders, window variants sold, snapshot rows."""
    window_days = in_range("window_days", window_days, 30, 365)
    orders = shop_orders.groupBy("shop_domain").agg(F.count(F.lit(1)).alias("orders_in_db"))
    sold = _distinct_variants(facts, "unique_variants_sold_window", in_window("created_at", as_of, window_days))
    snaps = snapshots.groupBy("shop_domain").agg(F.count(F.lit(1)).alias("variant_snapshots_total"))
    return _per_shop(shops, orders, sold, snaps)


def dashboard_metrics_legacy(shops: DataFrame, shop_orders: DataFrame, facts: DataFrame, snapshots: DataFrame,
                             as_of) -> DataFrame:
    """The older dashboard's counts: all-time variants sold and two-day snapshots."""
    orders = shop_orders.groupBy("shop_domain").agg(F.count(F.lit(1)).alias("orders_in_db"))
    sold = _distinct_variants(facts, "unique_variants_sold_all_time")
    snaps = (snapshots.filter(in_window("captured_at", as_of, 2, strict=True))
             .groupBy("shop_domain").agg(F.count(F.lit(1)).alias("recent_variant_snapshots")))
    return _per_shop(shops, orders, sold, snaps)


def latest_shop(shops: DataFrame) -> DataFrame:
    """The most recently registered shop (largest id, then smallest domain)."""
    return shops.orderBy(F.col("id").desc(), F.col("shop_domain").asc()).limit(1).select(
        "shop_domain", "id", "created_at")


def dashboard_labels(movers: DataFrame) -> DataFrame:
    """Display texts for slow movers: title fallbacks, money and time since last sale."""
    def dollars(c):
        return F.concat(F.lit("$"), F.call_function("format_number", c, F.lit("0.00")))

    return movers.select(
        *VARIANT_KEY,
        F.coalesce("product_title", F.lit("Unknown Product")).alias("product_label"),
        F.coalesce("variant_title", F.lit("")).alias("variant_label"),
        F.when(F.col("days_since_last_sale").isNull(), F.lit("Never"))
         .otherwise(F.concat(F.col("days_since_last_sale").cast("string"), F.lit(" days ago"))).alias("sold_label"),
        dollars(F.coalesce(F.col("current_price"), F.lit(0).cast("decimal(12,2)"))).alias("price_label"),
        F.when(F.col("suggested_price").isNull(), F.lit("—"))
         .otherwise(dollars(F.col("suggested_price"))).alias("suggested_label"),
    )
