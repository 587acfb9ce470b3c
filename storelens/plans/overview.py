"""Overviews from landed feeds: first-sync summary and highlights, store stats, samples.

Counters of documents fetched count every landed copy; entity counts count
distinct ids; stock and prices come from the current copy of each variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators import feed_state
from storelens.operators.keyed import pick_per_key
from storelens.operators.sales import VARIANT_KEY, in_window
from storelens.plans.dashboard import rank_within_shop
from storelens.sources import feeds


def _shops_of(*pages: DataFrame) -> DataFrame:
    out = pages[0].select("shop_domain")
    for p in pages[1:]:
        out = out.union(p.select("shop_domain"))
    return out.distinct()


def _fill(shops: DataFrame, *parts: DataFrame) -> DataFrame:
    out = shops
    names = []
    for p in parts:
        out = out.join(p, "shop_domain", "left")
        names += [c for c in p.columns if c != "shop_domain"]
    return out.select("shop_domain", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names])


def _count_distinct_ids(docs: DataFrame, name: str) -> DataFrame:
    return (docs.filter(F.col("id").isNotNull()).select("shop_domain", "id").distinct()
            .groupBy("shop_domain").agg(F.count(F.lit(1)).alias(name)))


def first_sync_summary(order_feed: DataFrame, variant_feed: DataFrame, as_of, days: int = 60,
                       order_documents: DataFrame | None = None, variant_documents: DataFrame | None = None) -> DataFrame:
    """Per shop: window orders and pages fetched, variants sampled, distinct variants sold.

    Documents parsed before may be given, so that only the pages' shops and numbers are read from the feeds.
    """
    orders = feeds.scan_orders(order_feed if order_documents is None else order_documents)
    fetched = (orders.filter(in_window("created_at", as_of, days))
               .groupBy("shop_domain").agg(F.count(F.lit(1)).alias("orders_fetched")))
    pages = (order_feed.select("shop_domain", "page_seq").distinct()
             .groupBy("shop_domain").agg(F.count(F.lit(1)).alias("order_pages_fetched")))
    variants = feeds.scan_variants(variant_feed if variant_documents is None else variant_documents)
    sampled = _count_distinct_ids(variants, "variants_sampled")
    last_landed = feed_state.current_copies(orders, order=feed_state.LAST_LANDED)
    sold = (last_landed.filter(in_window("created_at", as_of, days))
            .select("shop_domain", F.explode("line_items").alias("l"))
            .select("shop_domain", "l.variant_id", "l.quantity").filter(feed_state.valid_line())
            .select(*VARIANT_KEY).distinct()
            .groupBy("shop_domain").agg(F.count(F.lit(1)).alias("unique_variants_sold_60d")))
    return _fill(_shops_of(order_feed, variant_feed), fetched, pages, sampled, sold)


def _stock_of_current(variant_feed: DataFrame) -> DataFrame:
    return feed_state.current_variants(variant_feed).select(
        "shop_domain", F.col("id").alias("variant_id"), "inventory_quantity", "price", "sku", "title",
        "page_seq", "pos")


def top_sellers_with_stock(order_feed: DataFrame, variant_feed: DataFrame, as_of, days: int = 60,
                           k: int = 5) -> DataFrame:
    """Per shop, the k variants with most units in the window from raw lines, with current stock.

    Stock is 0 when the current copy has none, and null when the variant is
    not in the feed at all.
    """
    units = feed_state.units_sold_from_feed(order_feed, as_of, days, name="qty_sold_60d")
    ranked = rank_within_shop(units, "qty_sold_60d", k)
    stock = _stock_of_current(variant_feed).select(
        *VARIANT_KEY, F.coalesce("inventory_quantity", F.lit(0)).cast("long").alias("inventory_quantity"))
    return (ranked.join(stock, VARIANT_KEY, "left")
            .select("shop_domain", F.col("rank").cast("int"), "variant_id", "qty_sold_60d", "inventory_quantity"))


def unsold_stock(order_feed: DataFrame, variant_feed: DataFrame, as_of, days: int = 60,
                 min_stock: int = 20) -> DataFrame:
    """Current variants with no valid sale in the window and at least ``min_stock`` on hand."""
    units = feed_state.units_sold_from_feed(order_feed, as_of, days)
    cur = _stock_of_current(variant_feed)
    stock = F.coalesce("inventory_quantity", F.lit(0)).cast("long")
    price_text = F.col("price")
    price = (F.when(price_text.isNull() | (price_text == ""), F.lit(0.0))
             .otherwise(F.when(price_text.try_cast("decimal(38,10)").isNotNull(), price_text.try_cast("double"))))
    return (cur.join(units, VARIANT_KEY, "left_anti")
            .filter(stock >= min_stock)
            .select(*VARIANT_KEY, stock.alias("inventory_quantity"), price.alias("price"), "sku", "title",
                    "page_seq", "pos"))


def unsold_highlights(order_feed: DataFrame, variant_feed: DataFrame, as_of, days: int = 60,
                      min_stock: int = 20, n: int = 5) -> DataFrame:
    """Per shop, the first ``n`` unsold well-stocked variants in feed order."""
    rows = unsold_stock(order_feed, variant_feed, as_of, days, min_stock)
    w = Window.partitionBy("shop_domain").orderBy("page_seq", "pos", "variant_id")
    return (rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("shop_domain", F.col("rank").cast("int"), "variant_id", "inventory_quantity", "price",
                    "sku", "title"))


def entity_counts(product_feed: DataFrame, variant_feed: DataFrame, account_feed: DataFrame) -> DataFrame:
    """Per shop: distinct product, variant and customer ids in the landed feeds."""
    return _fill(_shops_of(product_feed, variant_feed, account_feed),
                 _count_distinct_ids(feeds.scan_products(product_feed), "products"),
                 _count_distinct_ids(feeds.scan_variants(variant_feed), "variants"),
                 _count_distinct_ids(feeds.scan_customers(account_feed), "customers"))


def inventory_units(variant_feed: DataFrame) -> DataFrame:
    """Per shop: current variants and their total stock, null counting 0, negatives subtracting."""
    cur = feed_state.current_variants(variant_feed)
    return cur.groupBy("shop_domain").agg(
        F.count(F.lit(1)).cast("long").alias("variants"),
        F.sum(F.coalesce("inventory_quantity", F.lit(0))).cast("long").alias("inventory_units"))


def store_stats(account_feed: DataFrame, product_feed: DataFrame, order_feed: DataFrame,
                variant_feed: DataFrame, as_of) -> DataFrame:
    """Per shop admin overview from the landed feeds."""
    shops = _shops_of(account_feed, product_feed, order_feed, variant_feed)
    names = feeds.shop_profiles(account_feed).select("shop_domain", F.col("name").alias("shop_name"))
    orders = (feed_state.current_orders(order_feed).filter(in_window("created_at", as_of, 30))
              .groupBy("shop_domain").agg(F.count(F.lit(1)).alias("orders_last_30d")))
    counts = _fill(shops,
                   _count_distinct_ids(feeds.scan_products(product_feed), "products"),
                   orders,
                   _count_distinct_ids(feeds.scan_customers(account_feed), "customers"),
                   inventory_units(variant_feed))
    return counts.join(names, "shop_domain", "left").select(
        "shop_domain", "shop_name", "products", "orders_last_30d", "customers", "variants", "inventory_units")


# Fields shown per entity in samples, as JSON field names in output order.
SAMPLE_FIELDS = {
    "product": ["id", "title", "product_type", "status", "created_at"],
    "variant": ["id", "product_id", "title", "price", "sku", "inventory_item_id", "inventory_quantity", "updated_at"],
    "order": ["id", "name", "created_at", "financial_status", "fulfillment_status", "total_price"],
    "customer": ["id", "created_at", "orders_count", "total_spent"],
}

ENTITY_MEMBERS = {"product": "products", "variant": "variants", "order": "orders", "customer": "customers"}


def entity_samples(product_feed: DataFrame, variant_feed: DataFrame, order_feed: DataFrame,
                   account_feed: DataFrame, n: int = 5) -> DataFrame:
    """Per shop and entity, the first ``n`` distinct ids in feed order with a fixed projection.

    ``fields`` is a JSON object of the first landed copy's values as given.
    """
    feeds_by_entity = {"product": product_feed, "variant": variant_feed, "order": order_feed,
                       "customer": account_feed}
    parts = []
    for entity, pages in feeds_by_entity.items():
        docs = feeds.documents(pages, ENTITY_MEMBERS[entity])
        doc = F.col("doc")
        projected = F.to_json(F.struct(*[F.try_variant_get(doc, f"$.{f}", "variant").alias(f)
                                         for f in SAMPLE_FIELDS[entity]]), {"ignoreNullFields": "false"})
        d = docs.select("shop_domain", "page_seq", "pos",
                        F.try_variant_get(doc, "$.id", "bigint").alias("id"), projected.alias("fields"))
        first = first_copy(d)
        w = Window.partitionBy("shop_domain").orderBy("page_seq", "pos", "id")
        parts.append(first.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
                     .select("shop_domain", F.lit(entity).alias("entity"), F.col("rank").cast("int"),
                             "id", "fields"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_copy(docs: DataFrame) -> DataFrame:
    """The first landed copy of each (shop, id)."""
    return pick_per_key(docs.filter(F.col("id").isNotNull()), ["shop_domain", "id"],
                        [F.col("page_seq"), F.col("pos")], newest=False)
