"""Next-state functions for the stored tables: register, insert, upsert, append, audit, delete.

Each function returns the next state (or the rows it adds) as a lazy plan; the
jobs in ``storelens.plans`` decide where it is written. New ids are the
table's largest id plus a distinct increasing offset per new row, so no single
task ever numbers the whole batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.values import instant_lit, is_finite_decimal, money
from storelens.operators import feed_state
from storelens.operators.keyed import pick_per_key
from storelens.operators.sales import in_window
from storelens.sources import feeds
from storelens.sources.tables import conform


def new_ids(df: DataFrame, existing_ids: DataFrame, name: str = "id", order: Sequence[str] = ()) -> DataFrame:
    """Give each row a new id above every existing id, increasing in ``order``.

    ``existing_ids`` has one column of ids; its maximum is one number fetched
    from a global aggregate. The offset is Spark's partition-wise increasing
    id, which after sorting by ``order`` grows in that order.
    """
    top = existing_ids.agg(F.max(F.col(existing_ids.columns[0]))).first()[0]
    base = int(top or 0) + 1
    ordered = df.orderBy(*order) if order else df
    return ordered.withColumn(name, F.lit(base) + F.monotonically_increasing_id())


# ------------------------------------------------------------------ shops


def register_shops(shops: DataFrame, order_feed: DataFrame, product_feed: DataFrame, as_of) -> DataFrame:
    """Add every shop seen in the order and product feeds; known shops stay as they are."""
    incoming = order_feed.select("shop_domain").union(product_feed.select("shop_domain")).distinct()
    fresh = incoming.join(shops.select("shop_domain"), "shop_domain", "left_anti")
    added = new_ids(fresh, shops.select("id"), order=["shop_domain"]).select(
        "shop_domain", "id", F.lit(None).cast("string").alias("scope"),
        instant_lit(as_of).alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"))
    return shops.unionByName(added)


def upsert_shops(shops: DataFrame, installs: DataFrame, as_of) -> DataFrame:
    """Record installs ``(shop_domain, scope, seq)``: the last install per shop wins.

    Known shops take the new scope (null overwrites) and ``updated_at = as_of``;
    new shops get ids above every existing id in install order. No access
    token is stored.
    """
    last = pick_per_key(installs, ["shop_domain"], [F.col("seq")], columns=["scope", "seq"])
    stamp = instant_lit(as_of)
    known = shops.join(last.select("shop_domain"), "shop_domain", "left_semi")
    updated = (known.drop("scope", "updated_at").join(last, "shop_domain")
               .select("shop_domain", "id", "scope", "created_at", stamp.alias("updated_at")))
    untouched = shops.join(last.select("shop_domain"), "shop_domain", "left_anti")
    fresh = last.join(shops.select("shop_domain"), "shop_domain", "left_anti")
    added = new_ids(fresh, shops.select("id"), order=["seq"]).select(
        "shop_domain", "id", "scope", stamp.alias("created_at"), stamp.alias("updated_at"))
    return untouched.unionByName(updated).unionByName(added)


# ------------------------------------------------------------------ orders and lines


def offered_orders(order_feed: DataFrame, as_of, days: int) -> DataFrame:
    """Order documents created in the window, every landed copy."""
    return feeds.scan_orders(order_feed).filter(in_window("created_at", as_of, days))


def new_orders(shop_orders: DataFrame, offered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First write wins on the order id: only orders that are not stored yet give rows to add.

    A new id takes its first landed copy whose total is empty, null or a
    decimal. Returns ``(rows to append, quarantined copies)``; copies whose total
    is not a number are quarantined.
    """
    text = F.col("total_price")
    usable = text.isNull() | (text == "") | is_finite_decimal(text)
    good = offered.filter(F.col("id").isNotNull() & usable)
    bad = offered.filter(F.col("id").isNotNull() & ~usable).select(
        "shop_domain", "page_seq", "pos", "id", F.lit("bad_total").alias("reason"))
    first = pick_per_key(good, ["id"], ["page_seq", "pos"], newest=False,
                         columns=["shop_domain", "created_at", "total_price"])
    fresh = (first.join(shop_orders.select("id"), "id", "left_anti")
             .select("id", "shop_domain", "created_at", money(F.col("total_price"), 18, 2).alias("total_price")))
    return fresh, bad


def offered_lines(offered: DataFrame) -> DataFrame:
    """Valid lines of offered orders with their arrival position."""
    lines = offered.select("page_seq", "pos", F.col("id").alias("order_id"),
                           F.posexplode("line_items").alias("line_pos", "l"))
    return (lines.select("page_seq", "pos", "line_pos", "order_id", "l.variant_id", "l.quantity")
            .filter(F.col("order_id").isNotNull() & feed_state.valid_line()))


LINE_KEY = ["order_id", "variant_id"]


def last_quantities(lines: DataFrame) -> DataFrame:
    """The last quantity seen per (order, variant), which replaces the stored one; nothing is summed."""
    return pick_per_key(lines, LINE_KEY, ["page_seq", "pos", "line_pos"], columns=["quantity"])


# ------------------------------------------------------------------ snapshots


def snapshot_rows(product_feed: DataFrame, snapshots: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows for every variant of every current product, stamped ``as_of``.

    Returns ``(rows to append, quarantined variants)``. A variant whose price
    is present but not a finite decimal ('' included) is quarantined. New ids
    are above every stored id, so they are above earlier snapshots of the
    same variant.
    """
    pv = feed_state.product_variants(product_feed)
    bad_price = F.col("price_text").isNotNull() & F.col("price").isNull()
    rows = new_ids(pv.filter(~bad_price), snapshots.select("id"))
    out = rows.select("id", "shop_domain", "variant_id", "product_id", "price", "inventory_quantity",
                      instant_lit(as_of).alias("captured_at"), "product_title", "variant_title")
    bad = pv.filter(bad_price).select("shop_domain", "product_id", "variant_id", "price_text",
                                      F.lit("bad_price").alias("reason"))
    return out, bad


# ------------------------------------------------------------------ logs


def numbered_log_rows(logs: DataFrame, rows: DataFrame) -> DataFrame:
    """A run's log rows with new ids above every id in the log."""
    return conform(new_ids(rows.drop("id"), logs.select("id")), schemas.REC_LOGS)


# ------------------------------------------------------------------ audits and deletes


def _broken(name: str, df: DataFrame, unique: tuple[str, list[str]], required: Sequence[str],
            parent: tuple[str, DataFrame] | None = None) -> DataFrame:
    """All checks of one table in one pass: rows are counted per key, and the counts summed up.

    ``unique`` names the check and its key columns; ``parent`` is a column and the table of values (one
    column of the same name) that it may refer to.
    """
    check, keys = unique
    if parent:
        column, values = parent
        df = df.join(values.distinct().withColumn("_known", F.lit(True)), column, "left")
    whole = F.lit(True)
    for k in keys:
        whole = whole & F.col(k).isNotNull()
    missing = {f"{c}_not_null": F.count_if(F.col(c).isNull()) for c in required}
    if parent:
        missing[f"{column}_fk"] = F.count_if(F.col(column).isNotNull() & F.col("_known").isNull())
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[c.alias(n) for n, c in missing.items()])
    sums = per_key.agg(F.sum(F.when(whole & (F.col("_n") > 1), F.col("_n"))).alias(check), *[F.sum(n).alias(n) for n in missing])
    return (sums.select(F.explode(F.array(*[F.struct(F.lit(n).alias("constraint_name"), F.coalesce(n, F.lit(0)).alias("violations"))
                                            for n in (check, *missing)])).alias("c"))
            .select(F.lit(name).alias("table_name"), "c.*"))


def constraint_violations(shops: DataFrame, shop_orders: DataFrame, order_items: DataFrame,
                          snapshots: DataFrame) -> DataFrame:
    """Rows breaking each declared unique, not-null and reference constraint (15 rows)."""
    shop, order = shops.select("shop_domain"), shop_orders.select(F.col("id").alias("order_id"))
    return (_broken("shops", shops, ("shop_domain_unique", ["shop_domain"]), ["shop_domain"])
            .union(_broken("shop_orders", shop_orders, ("id_unique", ["id"]), ["id", "shop_domain"], ("shop_domain", shop)))
            .union(_broken("order_items", order_items, ("order_variant_unique", LINE_KEY), ["variant_id", "quantity"],
                           ("order_id", order)))
            .union(_broken("variant_snapshots", snapshots, ("id_unique", ["id"]), ["shop_domain", "variant_id", "product_id"],
                           ("shop_domain", shop))))


def cascade_delete_shops(shops: DataFrame, shop_orders: DataFrame, order_items: DataFrame,
                         snapshots: DataFrame, domains: Sequence[str]) -> dict[str, DataFrame]:
    """Next state of the four tables after removing ``domains`` and everything under them.

    Items go with their removed order; items whose order is absent anyway, or
    that name the shop only in a legacy column, stay.
    """
    gone = F.col("shop_domain").isin(list(domains))
    removed_orders = shop_orders.filter(gone).select(F.col("id").alias("order_id"))
    return {
        "shops": shops.filter(~gone | F.col("shop_domain").isNull()),
        "shop_orders": shop_orders.filter(~gone | F.col("shop_domain").isNull()),
        "order_items": order_items.join(removed_orders, "order_id", "left_anti"),
        "variant_snapshots": snapshots.filter(~gone | F.col("shop_domain").isNull()),
    }
