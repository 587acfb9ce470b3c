"""Table-maintenance jobs: setup, daily ingest, syncs, deletes, logs and the nightly chain.

Each job reads through a ``TableStore``, writes every next table to a fresh
folder of its run, reads it back (cutting lineage so later steps and retries
start from stored files), and commits the run last. The sync cursor is always
written after the table it guards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.values import in_range, instant_lit
from storelens.operators import feed_state, tables
from storelens.operators.keyed import upsert
from storelens.operators.maintenance import heal_order_items, heal_orders
from storelens.operators.sales import VARIANT_KEY, latest_snapshots, sales_facts
from storelens.plans import dashboard
from storelens.plans import recommendations as recommend
from storelens.plans import sync
from storelens.sources import feeds
from storelens.sources.store import TableStore
from storelens.sources.tables import conform

STORED_TABLES = ["shops", "sync_state", "shop_orders", "order_items", "variant_snapshots", "order_details",
                 "products", "variants", "rec_logs"]


def setup_tables(store: TableStore, configured_shop: str | None = None, as_of=None) -> DataFrame:
    """Heal legacy columns, conform every stored table, and seed the configured shop.

    Returns the healed order lines ``(order_id, variant_id, quantity, shop_domain)``.
    Tables that have just their declared columns already are not written again, so running it on its own output
    changes nothing.
    """
    if not store.is_current("shop_orders"):
        store.write("shop_orders", conform(heal_orders(store.as_stored("shop_orders")), schemas.SHOP_ORDERS))
    orders = store.read("shop_orders")
    healed = heal_order_items(store.as_stored("order_items"), orders)
    if "shop_domain" not in healed.columns:
        healed = healed.withColumn("shop_domain", F.lit(None).cast("string"))
    store.write("order_items", healed.select("order_id", "variant_id", "quantity", "shop_domain"))
    items = store.as_stored("order_items")
    for name in STORED_TABLES:
        if name not in ("shop_orders", "order_items") and not store.is_current(name):
            store.write(name, store.read(name))
    if configured_shop:
        shops = store.read("shops")
        seed = store.spark.createDataFrame([(configured_shop,)], "shop_domain string")
        fresh = seed.join(shops.select("shop_domain"), "shop_domain", "left_anti")
        added = tables.new_ids(fresh, shops.select("id")).select(
            "shop_domain", "id", F.lit(None).cast("string").alias("scope"),
            instant_lit(as_of).alias("created_at") if as_of else F.current_timestamp().alias("created_at"),
            F.lit(None).cast("timestamp").alias("updated_at"))
        store.write("shops", shops.unionByName(added))
    return items


def register_shops(store: TableStore, as_of) -> DataFrame:
    return store.write("shops", tables.register_shops(store.read("shops"), store.read("order_feed"),
                                                      store.read("product_feed"), as_of))


def insert_orders(store: TableStore, as_of, days: int = 120) -> DataFrame:
    offered = tables.offered_orders(store.documents("order_feed"), as_of, days)
    fresh, bad = tables.new_orders(store.read("shop_orders"), offered)
    store.write_side("quarantine_orders", bad)
    store.append("shop_orders", fresh)
    return store.read("shop_orders")


def upsert_order_items(store: TableStore, as_of, days: int = 120) -> DataFrame:
    offered = tables.offered_orders(store.documents("order_feed"), as_of, days)
    return store.upsert("order_items", tables.last_quantities(tables.offered_lines(offered)), tables.LINE_KEY,
                        update=["quantity"])


def current_snapshots(store: TableStore, captured: DataFrame | None = None) -> DataFrame:
    """The stored table of every variant's newest snapshot, brought up to date with newly captured rows.

    Only the captured variants are compared and written. Without ``captured``, the table is drawn up from all snapshots.
    """
    if captured is None:
        newest = latest_snapshots(store.read("variant_snapshots"))
        store.write("current_snapshots", store.read("current_snapshots").limit(0))
    else:
        known = store.read("current_snapshots").join(captured.select(*VARIANT_KEY).distinct(), VARIANT_KEY, "left_semi")
        newest = latest_snapshots(captured.unionByName(known))
    return store.upsert("current_snapshots", newest, VARIANT_KEY,
                        update=[c for c in newest.columns if c not in VARIANT_KEY])


def append_snapshots(store: TableStore, as_of) -> DataFrame:
    """Append a capture of every current catalog variant; a replay replaces its own rows."""
    existing = store.read("variant_snapshots")
    stamp = instant_lit(as_of)
    replayed = existing.filter(F.col("captured_at") == stamp).limit(1).count() > 0
    if replayed:
        existing = store.write("variant_snapshots",
                               existing.filter(F.col("captured_at").isNull() | (F.col("captured_at") != stamp)))
    rows, bad = tables.snapshot_rows(store.documents("product_feed"), existing, as_of)
    store.write_side("quarantine_snapshots", bad)
    captured = store.append("variant_snapshots", rows)
    if store.has("current_snapshots"):
        # A replay took rows away, so what is newest may lie further back.
        current_snapshots(store, None if replayed else captured)
    return captured


def ingest_counters(order_feed: DataFrame, product_feed: DataFrame, as_of, days: int) -> DataFrame:
    """Per shop: orders, valid lines and catalog variants offered by a daily ingest."""
    offered = tables.offered_orders(order_feed, as_of, days)
    orders = offered.groupBy("shop_domain").agg(F.count(F.lit(1)).alias("orders_seen"))
    lines = (offered.select("shop_domain", F.explode("line_items").alias("l"))
             .select("shop_domain", "l.variant_id", "l.quantity").filter(feed_state.valid_line())
             .groupBy("shop_domain").agg(F.count(F.lit(1)).alias("items_offered")))
    nested = feeds.nested_variants(product_feed).select(
        "shop_domain", F.try_variant_get(F.col("doc"), "$.id", "bigint").alias("vid"))
    snaps = (nested.filter(F.col("vid").isNotNull() & (F.col("vid") != 0))
             .groupBy("shop_domain").agg(F.count(F.lit(1)).alias("snapshots_written")))
    shops = orders.select("shop_domain").union(snaps.select("shop_domain")).distinct()
    out = shops.join(orders, "shop_domain", "left").join(lines, "shop_domain", "left") \
        .join(snaps, "shop_domain", "left")
    return out.select("shop_domain", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                       for c in ["orders_seen", "items_offered", "snapshots_written"]])


def ingest_daily(store: TableStore, as_of, days: int = 120, commit: bool = True) -> DataFrame:
    """Register shops, store recent orders and lines, snapshot the catalog; per-shop counters."""
    days = in_range("days", days, 1, 365)
    register_shops(store, as_of)
    insert_orders(store, as_of, days)
    upsert_order_items(store, as_of, days)
    append_snapshots(store, as_of)
    counters = store.write_side("ingest_counters",
                                ingest_counters(store.documents("order_feed"), store.documents("product_feed"), as_of, days))
    if commit:
        store.commit()
    return counters


def run_sync(store: TableStore, kind: str, as_of=None, dry: bool = False, commit: bool = True):
    """Run one sync (orders, variants, products or catalog) and write its outputs.

    The table is written before the cursor. A dry run writes no table.
    """
    if kind == "orders":
        name, res = "order_details", sync.sync_orders(store.documents("order_feed"), store.read("order_details"),
                                                      store.read("sync_state"), as_of, dry)
    elif kind == "variants":
        name, res = "variants", sync.sync_variants(store.documents("variant_feed"), store.read("variants"),
                                                   store.read("sync_state"), as_of, dry)
    elif kind == "products":
        name, res = "products", sync.sync_products(store.documents("product_feed"), store.read("products"), dry)
    elif kind == "catalog":
        name, res = "variants", sync.sync_variant_catalog(store.documents("product_feed"), store.read("variants"), dry)
    else:
        raise ValueError(kind)
    if dry:
        return res
    changes = res.changes
    table = store.upsert(name, changes.rows, changes.keys, update=changes.update, insert=changes.insert)
    if res.quarantine is not None:
        store.write_side(f"quarantine_{kind}", res.quarantine)
    report = store.write_side(f"report_{kind}", res.report)
    if res.state is not None:
        store.write("sync_state", res.state)
    if commit:
        store.commit()
    return sync.SyncResult(table, store.read("sync_state") if res.state is not None else None, report,
                           res.quarantine)


def _forget_shops(store: TableStore, shops: Sequence[str]) -> None:
    """Take removed shops out of the table of current snapshots too, where there is one."""
    gone = F.coalesce(F.col("shop_domain").isin(list(shops)), F.lit(False))
    if store.has("current_snapshots") and not (current := store.read("current_snapshots")).filter(gone).isEmpty():
        store.write("current_snapshots", current.filter(~gone))


def cascade_delete_shops(store: TableStore, domains: Sequence[str]) -> DataFrame:
    """Remove shops with their orders, those orders' lines and their snapshots.

    Returns per table the rows before, removed and after. When no shop
    matches, no table is written.
    """
    names = ["shops", "shop_orders", "order_items", "variant_snapshots"]
    before = {n: store.read(n) for n in names}
    matches = before["shops"].filter(F.col("shop_domain").isin(list(domains))).limit(1).count() > 0 or \
        before["shop_orders"].filter(F.col("shop_domain").isin(list(domains))).limit(1).count() > 0 or \
        before["variant_snapshots"].filter(F.col("shop_domain").isin(list(domains))).limit(1).count() > 0
    after = tables.cascade_delete_shops(*[before[n] for n in names], domains) if matches else before
    rows = []
    for n in names:
        b = before[n].count()
        a = store.write(n, after[n]).count() if matches else b
        rows.append((n, b, b - a, a))
    _forget_shops(store, domains)
    store.commit()
    return store.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, "
                                             "rows_after bigint")


ERASED_TABLES = {  # Tables that erasure requests reach, and their column of order ids, if any.
    "shops": None, "installs": None, "sync_state": None, "shop_orders": "id", "order_items": "order_id",
    "order_details": "order_id", "variant_snapshots": None, "products": None, "variants": None, "rec_logs": None}


def erase_records(store: TableStore, shops: Sequence[str], orders: DataFrame) -> DataFrame:
    """Remove shops and orders (a table of ``order_id``), with all that depends on them, from every stored table.

    Order lines go with the stored order that they belong to; lines of orders not in store stay. Returns per
    table the rows before, removed and after. A table without such rows is not written again.
    """
    requested = store.write_side("erasure_orders", orders.select("order_id").filter("order_id IS NOT NULL").distinct())

    def marked(name: str, ids: DataFrame) -> DataFrame:
        df, key = store.read(name), ERASED_TABLES[name]
        gone = F.lit(False)
        if "shop_domain" in df.columns:
            gone = F.coalesce(F.col("shop_domain").isin(list(shops)), gone)
        if key:
            df = df.join(ids.select(F.col("order_id").alias("_asked")), F.col(key) == F.col("_asked"), "left")
            gone = gone | F.col("_asked").isNotNull()
        return df.withColumn("_gone", gone)

    removed = store.write_side("erased_orders", marked("shop_orders", requested).filter("_gone")
                               .select(F.col("id").alias("order_id")).filter("order_id IS NOT NULL").distinct())
    rows = []
    for name in ERASED_TABLES:
        found = marked(name, removed if name == "order_items" else requested)
        n, gone = found.agg(F.count(F.lit(1)), F.count_if("_gone")).first()
        if gone:
            store.write(name, found.filter("NOT _gone").drop("_gone", "_asked"))
        rows.append((name, n, gone, n - gone))
    _forget_shops(store, shops)
    store.commit()
    return store.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, "
                                             "rows_after bigint")


def write_log(store: TableStore, recs: DataFrame, as_of, window_days: int = 30) -> DataFrame:
    """Append a run's recommendations to the log; a rerun of the same run replaces its own rows."""
    logs, own = store.read("rec_logs"), F.col("created_at").eqNullSafe(instant_lit(as_of))
    if not logs.filter(own).isEmpty():
        logs = store.write("rec_logs", logs.filter(~own))
    return store.append("rec_logs", tables.numbered_log_rows(logs, recommend.log_rows(recs, as_of, window_days)))


def log_recommendations(store: TableStore, as_of, window_days: int = 30, commit: bool = True) -> DataFrame:
    """Append this run's recommendations to the log, and return the rows added."""
    rows = write_log(store, recommend.recommendations(*map(store.documents, ["variant_feed", "product_feed", "order_feed"]),
                                                      as_of, window_days), as_of, window_days)
    if commit:
        store.commit()
    return rows


def nightly_refresh(store: TableStore, as_of, ingest_days: int = 120, window_days: int = 120,
                    configured_shop: str | None = None) -> DataFrame:
    """Setup, ingest, all syncs, then the dashboard outputs on the refreshed tables.

    Nothing is committed until every step has written its tables.
    """
    setup_tables(store, configured_shop, as_of)
    ingest_daily(store, as_of, ingest_days, commit=False)
    for kind in ["orders", "variants", "products", "catalog"]:
        run_sync(store, kind, as_of, commit=False)
    facts = sales_facts(store.read("order_items"), store.read("shop_orders"))
    snaps = store.read("variant_snapshots")
    latest = store.read("current_snapshots") if store.has("current_snapshots") else current_snapshots(store)
    metrics = store.write_side("dashboard_metrics", dashboard.dashboard_metrics(
        store.read("shops"), store.read("shop_orders"), facts, snaps, as_of, window_days))
    store.write_side("top_sellers", dashboard.top_sellers(facts, latest, as_of, window_days))
    store.write_side("slow_movers", dashboard.slow_movers(latest, facts, as_of))
    recs = store.write_side("recommendations", recommend.recommendations(
        *map(store.documents, ["variant_feed", "product_feed", "order_feed"]), as_of))
    write_log(store, recs, as_of)
    store.commit()
    return metrics


def orders_catch_up(store: TableStore, as_of, page: int = 50) -> DataFrame:
    """Page-sized order syncs for every shop at once, repeated until no cursor moves.

    Each round, every shop still catching up takes its first ``page`` documents
    (by ``updated_at``, then landing order) at or after its cursor, applies
    them and moves its cursor to the newest ``updated_at`` taken. A shop stops
    after a round that leaves its cursor unchanged (a page full of documents
    sharing one time cannot progress). Rounds run for all shops together; the
    per-shop cut is a ``row_number() <= page`` filter, so no shop's backlog is
    gathered into one task. Each round writes its applied documents and the
    sync state; the final order details equal one full order sync.

    Returns per shop: rounds run (the final unchanged one included), the final
    cursor and the distinct orders applied.
    """
    from pyspark.sql import Window

    docs = feeds.scan_orders(store.read("order_feed")).filter(
        F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    docs = store.write_side("catch_up_documents", docs)
    state = store.read("sync_state")
    progress = (docs.select("shop_domain").distinct()
                .join(sync.cursors(state, "orders_cursor"), "shop_domain", "left")
                .select("shop_domain", F.col("_cursor").alias("cursor"), F.lit(0).alias("rounds"),
                        F.lit(False).alias("done")))
    progress = store.write_side("catch_up_progress", progress)
    taken_paths = []
    order = Window.partitionBy("shop_domain").orderBy("updated_at", "page_seq", "pos")
    while not (active := progress.filter(~F.col("done")).select("shop_domain", "cursor")).isEmpty():
        cand = docs.join(active, "shop_domain").filter(F.col("cursor").isNull() | (F.col("updated_at") >= F.col("cursor")))
        taken = (cand.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= page)
                 .drop("_n", "cursor"))
        taken = store.write_side("catch_up_round", taken)
        taken_paths.append(taken)
        newest = taken.groupBy("shop_domain").agg(F.max("updated_at").alias("_new"))
        p = progress.join(newest, "shop_domain", "left")
        is_active = ~F.col("done")
        moved = F.col("_new").isNotNull() & (F.col("cursor").isNull() | (F.col("_new") != F.col("cursor")))
        progress = store.write_side("catch_up_progress", p.select(
            "shop_domain",
            F.when(is_active & moved, F.col("_new")).otherwise(F.col("cursor")).alias("cursor"),
            F.when(is_active, F.col("rounds") + 1).otherwise(F.col("rounds")).alias("rounds"),
            (F.col("done") | ~moved).alias("done")))
        round_state = sync.advance_cursor(state, taken, "orders_cursor", as_of)
        state = store.write("sync_state", round_state)
    applied = docs.limit(0)
    for t in taken_paths:
        applied = applied.unionByName(t)
    rows = sync.order_detail_rows(sync.latest_orders(applied), as_of)
    store.write("order_details", upsert(store.read("order_details"), rows,
                                        sync.ORDER_KEY, update=sync.ORDER_DETAIL_COLUMNS))
    store.commit()
    counts = applied.select("shop_domain", "id").distinct().groupBy("shop_domain").agg(
        F.count(F.lit(1)).alias("orders_applied"))
    return (progress.join(counts, "shop_domain", "left")
            .select("shop_domain", F.col("rounds").cast("int"), F.col("cursor").alias("final_cursor"),
                    F.coalesce("orders_applied", F.lit(0)).cast("long").alias("orders_applied")))
