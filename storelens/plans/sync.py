"""Incremental and full syncs of landed feeds into the stored tables, for all shops at once.

Order and variant syncs take documents changed at or after each shop's cursor
(all of a shop's documents when it has none), keep the latest copy per key,
upsert them, and then move the cursor to the newest applied ``updated_at``.
Product and catalog syncs are full refreshes without cursors or deletes.
Every sync has a dry mode that returns the old table and writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.values import instant_lit, money
from storelens.operators.keyed import pick_per_key, upsert
from storelens.sources import feeds

ORDER_KEY = ["shop_domain", "order_id"]
VARIANT_KEY = ["shop_domain", "variant_id"]
PRODUCT_KEY = ["shop_domain", "product_id"]

ORDER_DETAIL_COLUMNS = ["name", "created_at_shop", "updated_at_shop", "financial_status", "fulfillment_status",
                        "currency", "total_price", "customer_id", "raw_json", "updated_at"]
VARIANT_SYNC_COLUMNS = ["product_id", "title", "price", "sku", "position", "created_at_shop", "updated_at_shop",
                        "inventory_quantity", "option1", "option2", "option3", "raw_json", "updated_at"]
CATALOG_UPDATE_COLUMNS = ["sku", "title", "price", "compare_at_price", "inventory_quantity", "inventory_policy",
                          "requires_shipping", "taxable", "barcode", "updated_at_shop"]
CATALOG_INSERT_COLUMNS = CATALOG_UPDATE_COLUMNS + ["product_id", "created_at_shop"]


@dataclass
class Changes:
    """Rows to write into a keyed table, one per key, and the columns that known and new keys take from them."""

    rows: DataFrame
    keys: list[str]
    update: list[str]
    insert: list[str] | None = None

    def onto(self, table: DataFrame) -> DataFrame:
        return upsert(table, self.rows, self.keys, update=self.update, insert=self.insert)


@dataclass
class SyncResult:
    """Next table, next sync state, per-shop report, quarantined documents and changes of one sync.

    A dry run has no changes.
    """

    table: DataFrame
    state: DataFrame | None
    report: DataFrame
    quarantine: DataFrame | None = None
    changes: Changes | None = None


def cursors(sync_state: DataFrame, cursor: str) -> DataFrame:
    return sync_state.select("shop_domain", F.col(cursor).alias("_cursor"))


def changes_since(docs: DataFrame, sync_state: DataFrame, cursor: str = "orders_cursor") -> DataFrame:
    """Documents at or after their shop's cursor; all of a shop's documents when it has none.

    With a cursor, a document whose ``updated_at`` is unreadable is left out.
    The cursor table has one row per shop, so Spark broadcasts it when it is
    small enough by its measured size.
    """
    d = docs.join(cursors(sync_state, cursor), "shop_domain", "left")
    keep = F.col("_cursor").isNull() | (F.col("updated_at") >= F.col("_cursor"))
    return d.filter(keep).withColumnRenamed("_cursor", "cursor_before")


def advance_cursor(sync_state: DataFrame, applied: DataFrame, cursor: str, as_of) -> DataFrame:
    """Move ``cursor`` of each shop with applied documents to their newest ``updated_at``.

    The other cursor is kept (null for a new row); idle shops are unchanged.
    """
    newest = (applied.groupBy("shop_domain").agg(F.max("updated_at").alias("_newest"))
              .filter(F.col("_newest").isNotNull()))
    state = sync_state
    j = state.join(newest, "shop_domain", "full_outer")
    moved = F.col("_newest").isNotNull()
    cols = []
    for c in ["orders_cursor", "variants_cursor"]:
        cols.append(F.when(moved, F.col("_newest")).otherwise(F.col(c)).alias(c) if c == cursor else F.col(c))
    return j.select("shop_domain", *cols,
                    F.when(moved, instant_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"))


def _report(batch: DataFrame, state: DataFrame, next_state: DataFrame, cursor: str) -> DataFrame:
    offered = batch.groupBy("shop_domain").agg(F.count(F.lit(1)).alias("documents_offered"))
    before = cursors(state, cursor).withColumnRenamed("_cursor", "cursor_before")
    after = cursors(next_state, cursor).withColumnRenamed("_cursor", "cursor_after")
    return (offered.join(before, "shop_domain", "left").join(after, "shop_domain", "left")
            .select("shop_domain", F.col("documents_offered").cast("long"), "cursor_before", "cursor_after"))


# ------------------------------------------------------------------ orders


def order_detail_rows(docs: DataFrame, as_of) -> DataFrame:
    """Order documents in the stored order-details shape, stamped ``updated_at = as_of``."""
    return docs.select(
        "shop_domain", F.col("id").alias("order_id"), "name",
        F.col("created_at").alias("created_at_shop"), F.col("updated_at").alias("updated_at_shop"),
        "financial_status", "fulfillment_status", "currency",
        money(F.col("total_price"), 18, 2).alias("total_price"),
        "customer_id", "raw_json", instant_lit(as_of).alias("updated_at"))


def latest_orders(docs: DataFrame) -> DataFrame:
    """The latest copy per (shop, order id): latest ``updated_at``, then last landed."""
    return pick_per_key(docs, ["shop_domain", "id"], ["updated_at", "page_seq", "pos"])


def sync_orders(order_feed: DataFrame, order_details: DataFrame, sync_state: DataFrame, as_of,
                dry: bool = False) -> SyncResult:
    """Apply order documents changed since each shop's cursor to order details."""
    offered = changes_since(feeds.scan_orders(order_feed), sync_state, "orders_cursor")
    batch = offered.filter(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    target = order_details
    if dry:
        return SyncResult(target, sync_state, _report(offered, sync_state, sync_state, "orders_cursor"))
    changes = Changes(order_detail_rows(latest_orders(batch), as_of), ORDER_KEY, ORDER_DETAIL_COLUMNS)
    state = advance_cursor(sync_state, batch, "orders_cursor", as_of)
    return SyncResult(changes.onto(target), state, _report(offered, sync_state, state, "orders_cursor"), changes=changes)


# ------------------------------------------------------------------ variants


def variant_documents(variant_feed: DataFrame) -> DataFrame:
    """Variant documents with typed fields, raw source, and storability checks."""
    d = feeds.documents(variant_feed, "variants")
    doc = F.col("doc")
    stock_type = feeds.json_type(doc, "inventory_quantity")
    out = d.select("shop_domain", "page_seq", "pos", *feeds.typed(doc, schemas.VARIANT_FIELDS),
                   F.to_json(doc).alias("raw_json"),
                   (stock_type.isNotNull() & (stock_type != "VOID")).alias("_stock_given"),
                   # The cast to an integer would cut 2.5 to 2 and read true as 1.
                   feeds.field(doc, "inventory_quantity", "string").rlike(r"^\s*[+-]?\d+(\.0*)?\s*$").alias("_stock_whole"))
    price = F.col("price")
    price_ok = price.isNull() | (price == "") | money(price).isNotNull()
    stock_ok = ~F.col("_stock_given") | (F.col("inventory_quantity").isNotNull() & F.col("_stock_whole"))
    reason = (F.when(F.col("id").isNull(), F.lit("missing_id"))
              .when(~price_ok, F.lit("bad_price"))
              .when(~stock_ok, F.lit("bad_stock")))
    return out.withColumn("reject_reason", reason).drop("_stock_given", "_stock_whole")


def variant_sync_rows(docs: DataFrame, as_of) -> DataFrame:
    return docs.select(
        "shop_domain", F.col("id").alias("variant_id"), "product_id", "title",
        money(F.col("price")).alias("price"), "sku", "position",
        F.col("created_at").alias("created_at_shop"), F.col("updated_at").alias("updated_at_shop"),
        "inventory_quantity", "option1", "option2", "option3", "raw_json",
        instant_lit(as_of).alias("updated_at"))


def sync_variants(variant_feed: DataFrame, variants: DataFrame, sync_state: DataFrame, as_of,
                  dry: bool = False) -> SyncResult:
    """Apply variant documents changed since each shop's cursor to the variants table."""
    docs = variant_documents(variant_feed)
    batch = changes_since(docs, sync_state, "variants_cursor")
    target = variants
    quarantine = batch.filter(F.col("reject_reason").isNotNull()).select(
        F.lit("variant_feed").alias("feed"), "shop_domain", "page_seq", "pos", "id",
        F.col("reject_reason").alias("reason"))
    good = batch.filter(F.col("reject_reason").isNull())
    if dry:
        return SyncResult(target, sync_state, _report(batch, sync_state, sync_state, "variants_cursor"), quarantine)
    latest = pick_per_key(good, ["shop_domain", "id"], ["updated_at", "page_seq", "pos"])
    changes = Changes(variant_sync_rows(latest, as_of), VARIANT_KEY, VARIANT_SYNC_COLUMNS)
    state = advance_cursor(sync_state, good, "variants_cursor", as_of)
    return SyncResult(changes.onto(target), state, _report(batch, sync_state, state, "variants_cursor"), quarantine, changes)


# ------------------------------------------------------------------ products and catalog


def json_text(doc, path: str):
    """A member as text: strings as given, other JSON values as their JSON text, null as null."""
    kind = feeds.json_type(doc, path)
    value = F.try_variant_get(doc, f"$.{path}", "variant")
    return (F.when(kind.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(doc, f"$.{path}", "string"))
            .otherwise(F.to_json(value)))


def product_rows(product_feed: DataFrame) -> DataFrame:
    """Landed products with an id in the stored shape, every copy kept."""
    doc = F.col("doc")
    return feeds.documents(product_feed, "products").select(
        "shop_domain", "page_seq", "pos", feeds.field(doc, "id", "bigint").alias("product_id"),
        json_text(doc, "title").alias("title"),
        feeds.field(doc, "updated_at", "instant").alias("updated_at_shop")).filter(F.col("product_id").isNotNull())


def sync_products(product_feed: DataFrame, products: DataFrame, dry: bool = False) -> SyncResult:
    """Full product refresh: upsert every landed product's title and update time; no deletes."""
    docs = product_rows(product_feed)
    report = docs.groupBy("shop_domain").agg(F.count(F.lit(1)).cast("long").alias("documents_offered"))
    target = products
    if dry:
        return SyncResult(target, None, report)
    last = pick_per_key(docs, PRODUCT_KEY, ["page_seq", "pos"], columns=["title", "updated_at_shop"])
    changes = Changes(last, PRODUCT_KEY, ["title", "updated_at_shop"])
    return SyncResult(changes.onto(target), None, report, changes=changes)


def catalog_rows(product_feed: DataFrame) -> DataFrame:
    """Nested variants as catalog rows (own product id), with price texts and a reject reason."""
    v = feeds.nested_variants(product_feed)
    doc = F.col("doc")
    price_t = feeds.field(doc, "price", "string")
    compare_t = feeds.field(doc, "compare_at_price", "string")

    def ok(t):
        return t.isNull() | (t == "") | money(t).isNotNull()

    out = v.select(
        "shop_domain", "page_seq", "product_pos", "variant_pos",
        feeds.field(doc, "id", "bigint").alias("variant_id"),
        feeds.field(doc, "product_id", "bigint").alias("product_id"),
        feeds.field(doc, "sku", "string").alias("sku"),
        feeds.field(doc, "title", "string").alias("title"),
        money(price_t).alias("price"), money(compare_t).alias("compare_at_price"),
        feeds.field(doc, "inventory_quantity", "int").alias("inventory_quantity"),
        feeds.field(doc, "inventory_policy", "string").alias("inventory_policy"),
        feeds.field(doc, "requires_shipping", "boolean").alias("requires_shipping"),
        feeds.field(doc, "taxable", "boolean").alias("taxable"),
        feeds.field(doc, "barcode", "string").alias("barcode"),
        feeds.field(doc, "created_at", "instant").alias("created_at_shop"),
        feeds.field(doc, "updated_at", "instant").alias("updated_at_shop"),
        F.when(feeds.field(doc, "id", "bigint").isNull(), F.lit("missing_id"))
         .when(~ok(price_t) | ~ok(compare_t), F.lit("bad_price")).alias("reject_reason"))
    return out


def sync_variant_catalog(product_feed: DataFrame, variants: DataFrame, dry: bool = False) -> SyncResult:
    """Full variant refresh from nested product documents.

    Existing keys take the catalog fields; product id and creation time are
    set only when a key is new.
    """
    rows = catalog_rows(product_feed)
    report = rows.groupBy("shop_domain").agg(F.count(F.lit(1)).cast("long").alias("documents_offered"))
    quarantine = rows.filter(F.col("reject_reason").isNotNull()).select(
        F.lit("product_feed").alias("feed"), "shop_domain", "page_seq", "product_pos", "variant_pos",
        "variant_id", F.col("reject_reason").alias("reason"))
    target = variants
    if dry:
        return SyncResult(target, None, report, quarantine)
    good = rows.filter(F.col("reject_reason").isNull())
    last = pick_per_key(good, VARIANT_KEY, ["page_seq", "product_pos", "variant_pos"],
                        columns=CATALOG_INSERT_COLUMNS)
    changes = Changes(last, VARIANT_KEY, CATALOG_UPDATE_COLUMNS, CATALOG_INSERT_COLUMNS)
    return SyncResult(changes.onto(target), None, report, quarantine, changes)


def sync_preview(order_feed: DataFrame, variant_feed: DataFrame, product_feed: DataFrame,
                 sync_state: DataFrame) -> DataFrame:
    """Per shop and feed: documents a sync would offer and the cursor it would start from."""
    orders = changes_since(feeds.scan_orders(order_feed), sync_state, "orders_cursor")
    variants = changes_since(feeds.scan_variants(variant_feed), sync_state, "variants_cursor")
    products = feeds.documents(product_feed, "products")
    catalog = feeds.nested_variants(product_feed)

    def count(df, feed, with_cursor):
        cur = F.max("cursor_before") if with_cursor else F.lit(None).cast("timestamp")
        return df.groupBy("shop_domain").agg(F.count(F.lit(1)).cast("long").alias("rows_offered"),
                                             cur.alias("cursor_before")) \
            .select("shop_domain", F.lit(feed).alias("feed"), "rows_offered", "cursor_before")

    return (count(orders, "orders", True).unionByName(count(variants, "variants", True))
            .unionByName(count(products, "products", False)).unionByName(count(catalog, "catalog_variants", False)))
