"""Ready-to-run jobs: each takes a session and a folder of stored tables.

Every function here reads the tables it needs from ``base`` (Parquet files
named after the tables), runs one report or maintenance job over all shops
with its default parameters, and returns the result as a DataFrame. Jobs that
maintain tables also write the next state under the session's storage root
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import schemas
from storelens.operators import feed_state, maintenance, sales, tables
from storelens.plans import catch_up, dashboard, history, maintain, overview, quarantine, repair, sync
from storelens.plans import recommendations as recommend
from storelens.session import new_run_dir
from storelens.sources import feeds
from storelens.sources.store import TableStore
from storelens.sources.tables import conform, load, read_table
from storelens.streaming import feed_streams as streams

# Reporting instant used when no other is given: the end of the loaded period.
DEFAULT_AS_OF = "2026-07-01T00:00:00Z"

# Weekly runs around that time, made up for by default.
MISSED_RUNS = ("2026-06-24T00:00:00Z", DEFAULT_AS_OF, "2026-07-08T00:00:00Z")


def _facts(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_facts(load(spark, base, "order_items"), load(spark, base, "shop_orders"))


# ---------------------------------------------------------------- dashboard


def slow_movers(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.slow_movers(load(spark, base, "variant_snapshots"), _facts(spark, base), as_of)


def slow_mover_presets(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.slow_mover_presets(load(spark, base, "variant_snapshots"), _facts(spark, base), as_of)


def dashboard_labels(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.dashboard_labels(slow_movers(spark, base, as_of))


def top_sellers(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.top_sellers(_facts(spark, base), load(spark, base, "variant_snapshots"), as_of)


def top_sellers_legacy(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.top_sellers_legacy(_facts(spark, base), as_of)


def dashboard_metrics(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.dashboard_metrics(load(spark, base, "shops"), load(spark, base, "shop_orders"),
                                       _facts(spark, base), load(spark, base, "variant_snapshots"), as_of)


def dashboard_metrics_legacy(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.dashboard_metrics_legacy(load(spark, base, "shops"), load(spark, base, "shop_orders"),
                                              _facts(spark, base), load(spark, base, "variant_snapshots"), as_of)


def latest_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return sales.latest_snapshots(load(spark, base, "variant_snapshots"))


def inventory_activity(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    act = sales.inventory_activity(load(spark, base, "variant_snapshots"), _facts(spark, base), as_of)
    return act.select("shop_domain", "variant_id", "stock", "captured_at", "qty_sold_window", "last_sold_at")


def sales_facts(spark: SparkSession, base: str) -> DataFrame:
    return _facts(spark, base)


def units_sold(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sales.units_sold(_facts(spark, base), as_of, 120)


def last_sale(spark: SparkSession, base: str) -> DataFrame:
    return sales.last_sale(_facts(spark, base))


def order_counts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.order_counts(load(spark, base, "shops"), load(spark, base, "shop_orders"), as_of)


def snapshot_counts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.snapshot_counts(load(spark, base, "shops"), load(spark, base, "variant_snapshots"), as_of)


def distinct_variants_sold(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.distinct_variants_sold(load(spark, base, "shops"), _facts(spark, base), as_of)


def approx_distinct_variants_sold(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.approx_distinct_variants_sold(load(spark, base, "shops"), _facts(spark, base), as_of)


def latest_shop(spark: SparkSession, base: str) -> DataFrame:
    return dashboard.latest_shop(load(spark, base, "shops"))


def inventory_history(spark: SparkSession, base: str, shops=None) -> DataFrame:
    return history.inventory_history(load(spark, base, "variant_snapshots"), shops)


def restock_forecast(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, shops=None) -> DataFrame:
    return history.restock_forecast(load(spark, base, "variant_snapshots"), _facts(spark, base), as_of, shops=shops)


def price_change_effects(spark: SparkSession, base: str) -> DataFrame:
    return history.price_change_effects(load(spark, base, "variant_snapshots"), _facts(spark, base))


def rule_backtest(spark: SparkSession, base: str) -> DataFrame:
    return history.rule_backtest(load(spark, base, "variant_snapshots"), _facts(spark, base))


def sync_audit(spark: SparkSession, base: str) -> DataFrame:
    """Counts per shop and entity; the ids behind them are written beside, one folder per finding."""
    checks = [(feeds.scan_orders, "order_feed", "order_details", "order_id", "orders"),
              (feeds.scan_variants, "variant_feed", "variants", "variant_id", "variants"),
              (feeds.scan_products, "product_feed", "products", "product_id", "products")]
    rows = None
    for scan, feed, table, key, entity in checks:
        found = history.audit_rows(scan(load(spark, base, feed)), load(spark, base, table), key, entity)
        rows = found if rows is None else rows.unionByName(found)
    path = new_run_dir(spark, "sync-audit")
    rows.write.partitionBy("finding").parquet(path)
    schema = "shop_domain string, entity string, id bigint, finding string"
    return history.audit_summary(spark.read.schema(schema).parquet(path))


# ------------------------------------------------------------ landed feeds


def _feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    return load(spark, base, name)


def _scanned(store: TableStore, feed: str) -> DataFrame:
    """Parse the pages once, and store their documents and the numbers of bad pages per shop in the run's folder."""
    store.write_health(feed)
    return store.documents(feed)


def scan_orders(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    return feeds.scan_orders(_scanned(_store(spark, base, "scan-orders", run), "order_feed"))


def scan_products(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    return feeds.scan_products(_scanned(_store(spark, base, "scan-products", run), "product_feed"))


def scan_variants(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    return feeds.scan_variants(_scanned(_store(spark, base, "scan-variants", run), "variant_feed"))


def scan_customers(spark: SparkSession, base: str, run: str | None = None) -> DataFrame:
    return feeds.scan_customers(_scanned(_store(spark, base, "scan-customers", run), "account_feed"))


def shop_profiles(spark: SparkSession, base: str) -> DataFrame:
    return feeds.shop_profiles(_feed(spark, base, "account_feed"))


def variant_recordset(spark: SparkSession, base: str) -> DataFrame:
    return feeds.variant_recordset(_feed(spark, base, "product_feed"))


def list_products(spark: SparkSession, base: str) -> DataFrame:
    return feed_state.list_products(_feed(spark, base, "product_feed"))


def order_lines(spark: SparkSession, base: str) -> DataFrame:
    return feed_state.order_lines(_feed(spark, base, "order_feed"))


def product_variants(spark: SparkSession, base: str) -> DataFrame:
    return feed_state.product_variants(_feed(spark, base, "product_feed")).drop("price_text")


def current_feed_orders(spark: SparkSession, base: str) -> DataFrame:
    return feed_state.current_feed_orders(_feed(spark, base, "order_feed"))


def current_feed_variants(spark: SparkSession, base: str) -> DataFrame:
    return feed_state.current_feed_variants(_feed(spark, base, "variant_feed"))


def units_sold_from_feed(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return feed_state.units_sold_from_feed(_feed(spark, base, "order_feed"), as_of, 30)


# ------------------------------------------------------------ rules


def _recs(spark: SparkSession, base: str, as_of) -> DataFrame:
    return recommend.recommendations(_feed(spark, base, "variant_feed"), _feed(spark, base, "product_feed"),
                                     _feed(spark, base, "order_feed"), as_of)


def rule_eligible_variants(spark: SparkSession, base: str) -> DataFrame:
    return recommend.rule_eligible_variants(_feed(spark, base, "variant_feed"), _feed(spark, base, "product_feed")) \
        .select("shop_domain", "variant_id", "product_id", "product_type", "price", "stock")


def recommendations(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _recs(spark, base, as_of)


def price_increases(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return recommend.price_increases(_recs(spark, base, as_of))


def price_decreases(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return recommend.price_decreases(_recs(spark, base, as_of))


def restock_alerts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return recommend.restock_alerts(_recs(spark, base, as_of))


def recommendation_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return recommend.recommendation_summary(_feed(spark, base, "variant_feed"), _feed(spark, base, "order_feed"),
                                            _recs(spark, base, as_of), as_of)


def recommendation_labels(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return recommend.recommendation_labels(_recs(spark, base, as_of))


# ------------------------------------------------------------ overviews


def first_sync_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, run: str | None = None) -> DataFrame:
    """The first-sync summary; its top sellers and unsold highlights are written beside it, to the folder ``run``."""
    store = _store(spark, base, "first-sync", run)
    orders, variants = store.documents("order_feed"), store.documents("variant_feed")
    store.write_side("top_sellers_with_stock", overview.top_sellers_with_stock(orders, variants, as_of))
    store.write_side("unsold_highlights", overview.unsold_highlights(orders, variants, as_of))
    return store.write_side("first_sync_summary", overview.first_sync_summary(
        store.read("order_feed"), store.read("variant_feed"), as_of, order_documents=orders, variant_documents=variants))


def top_sellers_with_stock(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return overview.top_sellers_with_stock(_feed(spark, base, "order_feed"), _feed(spark, base, "variant_feed"),
                                           as_of)


def unsold_stock(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return overview.unsold_stock(_feed(spark, base, "order_feed"), _feed(spark, base, "variant_feed"), as_of) \
        .drop("page_seq", "pos")


def unsold_highlights(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return overview.unsold_highlights(_feed(spark, base, "order_feed"), _feed(spark, base, "variant_feed"), as_of)


def entity_counts(spark: SparkSession, base: str) -> DataFrame:
    return overview.entity_counts(_feed(spark, base, "product_feed"), _feed(spark, base, "variant_feed"),
                                  _feed(spark, base, "account_feed"))


def inventory_units(spark: SparkSession, base: str) -> DataFrame:
    return overview.inventory_units(_feed(spark, base, "variant_feed"))


def store_stats(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return overview.store_stats(_feed(spark, base, "account_feed"), _feed(spark, base, "product_feed"),
                                _feed(spark, base, "order_feed"), _feed(spark, base, "variant_feed"), as_of)


def entity_samples(spark: SparkSession, base: str) -> DataFrame:
    return overview.entity_samples(_feed(spark, base, "product_feed"), _feed(spark, base, "variant_feed"),
                                   _feed(spark, base, "order_feed"), _feed(spark, base, "account_feed"))


# ------------------------------------------------------------ table maintenance


# These jobs write their tables to the new folder ``run`` (one is made up if not given). With ``after``, the
# folder of an earlier finished run, they go on from its tables: cursors, logs and stored rows carry over.


def _store(spark: SparkSession, base: str, job: str, run: str | None = None, after: str | None = None) -> TableStore:
    return TableStore(spark, base, run or new_run_dir(spark, job), after=after)


def heal_orders(spark: SparkSession, base: str) -> DataFrame:
    healed = maintenance.heal_orders(read_table(spark, base, "shop_orders"))
    return healed.select("id", "shop_domain", "created_at", "total_price")


def setup_tables(spark: SparkSession, base: str, shop: str | None = None, as_of=DEFAULT_AS_OF, run: str | None = None,
                 after: str | None = None) -> DataFrame:
    store = _store(spark, base, "setup", run, after)
    out = maintain.setup_tables(store, shop, as_of)
    store.commit()
    return out


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    stored_orders = conform(read_table(spark, base, "shop_orders"), schemas.SHOP_ORDERS)
    return tables.constraint_violations(load(spark, base, "shops"), stored_orders,
                                        load(spark, base, "order_items"), load(spark, base, "variant_snapshots"))


def cascade_delete_shops(spark: SparkSession, base: str, shops=("tallgrass-outfitters.example",),
                         run: str | None = None, after: str | None = None) -> DataFrame:
    return maintain.cascade_delete_shops(_store(spark, base, "cascade-delete", run, after), list(shops))


def record_installs(spark: SparkSession, base: str, installs: DataFrame, as_of=DEFAULT_AS_OF, run: str | None = None,
                    after: str | None = None) -> DataFrame:
    """The shops table with a batch of installs (shop_domain, scope, seq) recorded."""
    store = _store(spark, base, "record-installs", run, after)
    out = store.write("shops", tables.upsert_shops(store.read("shops"), installs, as_of))
    store.commit()
    return out


def erase_records(spark: SparkSession, base: str, shops=("tallgrass-outfitters.example",), order_ids=None,
                  run: str | None = None, after: str | None = None) -> DataFrame:
    """Carry out erasure requests for shops and order ids (by default, all orders stored before August 2025).

    Without an earlier run there is no log of recommendations yet, so one is drawn up first.
    """
    store = _store(spark, base, "erase-records", run, after)
    if not after:
        maintain.log_recommendations(store, DEFAULT_AS_OF, commit=False)
    if order_ids is None:
        old = F.col("created_at") < F.lit("2025-08-01T00:00:00Z").cast("timestamp")
        orders = store.read("shop_orders").filter(old).select(F.col("id").alias("order_id"))
    else:
        orders = spark.createDataFrame([(i,) for i in order_ids], "order_id bigint")
    return maintain.erase_records(store, shops, orders)


def register_shops(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                   run: str | None = None, after: str | None = None) -> DataFrame:
    store = _store(spark, base, "register-shops", run, after)
    out = maintain.register_shops(store, as_of)
    store.commit()
    return out


def insert_orders(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                  run: str | None = None, after: str | None = None) -> DataFrame:
    store = _store(spark, base, "insert-orders", run, after)
    out = maintain.insert_orders(store, as_of, 120)
    store.commit()
    return out


def upsert_order_items(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                       run: str | None = None, after: str | None = None) -> DataFrame:
    store = _store(spark, base, "upsert-order-items", run, after)
    out = maintain.upsert_order_items(store, as_of, 120)
    store.commit()
    return out


def append_snapshots(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                     run: str | None = None, after: str | None = None) -> DataFrame:
    store = _store(spark, base, "append-snapshots", run, after)
    out = maintain.append_snapshots(store, as_of)
    store.commit()
    return out


def ingest_daily(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                 run: str | None = None, after: str | None = None) -> DataFrame:
    return maintain.ingest_daily(_store(spark, base, "ingest-daily", run, after), as_of, 120)


def changes_since(spark: SparkSession, base: str) -> DataFrame:
    docs = feeds.scan_orders(load(spark, base, "order_feed"))
    return sync.changes_since(docs, load(spark, base, "sync_state")).select(
        "shop_domain", "page_seq", "pos", "id", "updated_at")


def advance_cursor(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, run: str | None = None,
                   after: str | None = None) -> DataFrame:
    store = _store(spark, base, "advance-cursor", run, after)
    state = store.read("sync_state")
    batch = sync.changes_since(feeds.scan_orders(store.read("order_feed")), state)
    out = store.write("sync_state", sync.advance_cursor(state, batch, "orders_cursor", as_of))
    store.commit()
    return out


def sync_preview(spark: SparkSession, base: str) -> DataFrame:
    return sync.sync_preview(load(spark, base, "order_feed"), load(spark, base, "variant_feed"),
                             load(spark, base, "product_feed"), load(spark, base, "sync_state"))


def sync_orders(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                run: str | None = None, after: str | None = None) -> DataFrame:
    return maintain.run_sync(_store(spark, base, "sync-orders", run, after), "orders", as_of).table


def sync_variants(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                  run: str | None = None, after: str | None = None) -> DataFrame:
    return maintain.run_sync(_store(spark, base, "sync-variants", run, after), "variants", as_of).table


def sync_products(spark: SparkSession, base: str, run: str | None = None, after: str | None = None) -> DataFrame:
    return maintain.run_sync(_store(spark, base, "sync-products", run, after), "products").table


def sync_variant_catalog(spark: SparkSession, base: str, dry: bool = False, run: str | None = None,
                         after: str | None = None) -> DataFrame:
    """The variants table with the landed product catalog merged in; with ``dry``, the table as it is."""
    return maintain.run_sync(_store(spark, base, "sync-variant-catalog", run, after), "catalog", dry=dry).table


def log_recommendations(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                        run: str | None = None, after: str | None = None) -> DataFrame:
    return maintain.log_recommendations(_store(spark, base, "log-recommendations", run, after), as_of)


def repair_tables(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, run: str | None = None,
                  after: str | None = None) -> DataFrame:
    """Rows added to and updated in the stored orders, variants and products by documents that syncs passed over."""
    return repair.repair_tables(_store(spark, base, "repair-tables", run, after), as_of)


def missed_runs(spark: SparkSession, base: str, run_times=MISSED_RUNS, folder: str | None = None,
                after: str | None = None) -> DataFrame:
    """Order syncs and recommendation logs for missed run times, each going on from the run before.

    Given the ``folder`` of a chain that was stopped, it resumes at the first run that did not finish.
    """
    return catch_up.missed_runs(spark, base, run_times, folder or new_run_dir(spark, "missed-runs"), after)


def nightly_refresh(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                    run: str | None = None, after: str | None = None) -> DataFrame:
    return maintain.nightly_refresh(_store(spark, base, "nightly-refresh", run, after), as_of)


def feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    rejected = quarantine.rejected_items(load(spark, base, "order_feed"), load(spark, base, "product_feed"),
                                         load(spark, base, "variant_feed"), load(spark, base, "account_feed"))
    stored, _ = quarantine.write_quarantine(rejected, new_run_dir(spark, "feed-quarantine"))
    return stored.select(*quarantine.RESULT_COLUMNS)


# ------------------------------------------------------------ streams


# A stream keeps its progress and its batches in ``folder``. Given the same one again, it reads only pages landed since,
# and with ``after``, the last run of the stream, only the batches that run has not merged yet.


def _stream_dirs(spark: SparkSession, store: TableStore, job: str, folder: str | None) -> tuple[str, str, int]:
    out = folder or new_run_dir(spark, job)
    return out, f"{out}/_checkpoint", streams.merged_batch(store, out)


def _upsert(store: TableStore, name: str, changes: sync.Changes) -> DataFrame:
    return store.upsert(name, changes.rows, changes.keys, update=changes.update, insert=changes.insert)


def stream_order_sync(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, folder: str | None = None,
                      run: str | None = None, after: str | None = None) -> DataFrame:
    store = _store(spark, base, "order-sync-tables", run, after)
    out, checkpoint, since = _stream_dirs(spark, store, "stream-order-sync", folder)
    streams.stream_order_sync(spark, streams.feed_stream(spark, base, "order_feed"), out, checkpoint, as_of)
    table = _upsert(store, "order_details", streams.order_changes(spark, out, store.read("order_details"), as_of, since))
    store.write("sync_state", streams.merged_cursors(spark, out, store.read("sync_state"), "orders_cursor", as_of, since))
    streams.record_merged(store, out, "order_details")
    store.commit()
    return table.drop("updated_at")


def stream_variant_sync(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, folder: str | None = None,
                        run: str | None = None, after: str | None = None) -> DataFrame:
    store = _store(spark, base, "variant-sync-tables", run, after)
    out, checkpoint, since = _stream_dirs(spark, store, "stream-variant-sync", folder)
    streams.stream_variant_sync(spark, streams.feed_stream(spark, base, "variant_feed"), out, checkpoint, as_of)
    table = _upsert(store, "variants", streams.variant_changes(spark, out, store.read("variants"), since))
    store.write("sync_state", streams.merged_cursors(spark, out, store.read("sync_state"), "variants_cursor", as_of, since))
    streams.record_merged(store, out, "variants")
    store.commit()
    return table


def stream_order_ingest(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, folder: str | None = None,
                        run: str | None = None, after: str | None = None) -> DataFrame:
    store = _store(spark, base, "order-ingest-tables", run, after)
    out, checkpoint, since = _stream_dirs(spark, store, "stream-order-ingest", folder)
    streams.stream_order_ingest(spark, streams.feed_stream(spark, base, "order_feed"), out, checkpoint)
    store.write("shops", streams.shops_after_stream(spark, out, store.read("shops"), as_of, since))
    fresh, lines = streams.ingested(spark, out, store.read("shop_orders"), since)
    store.append("shop_orders", fresh)
    items = store.upsert("order_items", lines, tables.LINE_KEY, update=["quantity"])
    streams.record_merged(store, out, "shop_orders")
    store.commit()
    return items.select("order_id", "variant_id", "quantity").join(
        store.read("shop_orders").withColumnRenamed("id", "order_id"), "order_id", "inner").select(
        "order_id", "variant_id", "quantity", "shop_domain", "created_at", "total_price")


def stream_snapshot_capture(spark: SparkSession, base: str, folder: str | None = None, run: str | None = None,
                            after: str | None = None) -> DataFrame:
    """All captures of the stream so far; new ones are appended to the stored snapshots."""
    store = _store(spark, base, "snapshot-capture-tables", run, after)
    out, checkpoint, since = _stream_dirs(spark, store, "stream-snapshot-capture", folder)
    id_base = streams.id_base_for(spark, out, store.read("variant_snapshots"))
    streams.stream_snapshot_capture(spark, streams.feed_stream(spark, base, "product_feed"), out, checkpoint, id_base)
    captured = store.append("variant_snapshots", streams.captured_rows(spark, out, since))
    if store.has("current_snapshots"):
        maintain.current_snapshots(store, captured)
    streams.record_merged(store, out, "variant_snapshots")
    store.commit()
    return streams.captured_rows(spark, out).select(
        "shop_domain", "variant_id", "product_id", "price", "inventory_quantity", "captured_at",
        "product_title", "variant_title")


def orders_catch_up(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                    run: str | None = None, after: str | None = None) -> DataFrame:
    return maintain.orders_catch_up(_store(spark, base, "orders-catch-up", run, after), as_of)
