"""Current copies of landed documents, and the sales lines and variants derived from them.

Pages are re-landed and documents revised, so most feed reports start from one
current copy per (shop, id): the latest ``updated_at`` (null counting as
oldest), then the last landed copy by ``(page_seq, pos)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.values import money
from storelens.operators.keyed import pick_per_key
from storelens.operators.sales import VARIANT_KEY, in_window
from storelens.sources import feeds

DOC_KEY = ["shop_domain", "id"]
LATEST_COPY = ["updated_at", "page_seq", "pos"]
LAST_LANDED = ["page_seq", "pos"]


def current_copies(docs: DataFrame, *, count_as: str | None = None, order=None) -> DataFrame:
    """One copy per (shop, id) among documents with an id: latest update, then last landed."""
    return pick_per_key(docs.filter(F.col("id").isNotNull()), DOC_KEY, order or LATEST_COPY, count_as=count_as)


def current_feed_orders(order_feed: DataFrame) -> DataFrame:
    """The current copy of every order, with the number of landed copies."""
    cur = current_copies(feeds.scan_orders(order_feed), count_as="copies")
    return cur.select("shop_domain", "id", "page_seq", "pos", "created_at", "updated_at", "financial_status",
                      "fulfillment_status", "total_price", "customer_id", "raw_json",
                      F.col("copies").cast("long"))


def current_feed_variants(variant_feed: DataFrame) -> DataFrame:
    """The current copy of every variant, with the number of landed copies."""
    cur = current_copies(feeds.scan_variants(variant_feed), count_as="copies")
    return cur.select("shop_domain", "id", "product_id", "page_seq", "pos", "price", "inventory_quantity",
                      "updated_at", F.col("copies").cast("long"))


def current_variants(variant_feed: DataFrame) -> DataFrame:
    """Current variant copies with all typed fields."""
    return current_copies(feeds.scan_variants(variant_feed))


def current_orders(order_feed: DataFrame) -> DataFrame:
    """Current order copies with all typed fields and lines."""
    return current_copies(feeds.scan_orders(order_feed))


def current_products(product_feed: DataFrame) -> DataFrame:
    """Current product copies with typed fields and their nested variants.

    ``variants`` holds each nested variant's fields in order, and
    ``title_is_text`` tells whether the title is a JSON string.
    """
    d = feeds.documents(product_feed, "products")
    doc = F.col("doc")
    nested = F.transform(F.try_variant_get(doc, "$.variants", "array<variant>"), lambda x: F.struct(
        F.try_variant_get(x, "$.id", "bigint").alias("id"),
        F.try_variant_get(x, "$.product_id", "bigint").alias("product_id"),
        F.try_variant_get(x, "$.title", "string").alias("title"),
        (F.schema_of_variant(F.try_variant_get(x, "$.title", "variant")) == "STRING").alias("title_is_text"),
        F.try_variant_get(x, "$.price", "string").alias("price"),
        F.try_variant_get(x, "$.inventory_quantity", "int").alias("inventory_quantity"),
    ))
    docs = d.select("shop_domain", "page_seq", "pos", *feeds.typed(doc, schemas.PRODUCT_FIELDS),
                    feeds.is_json_string(doc, "title").alias("title_is_text"),
                    nested.alias("variants"))
    return current_copies(docs)


def product_variants(product_feed: DataFrame) -> DataFrame:
    """Variants of current products with the parent's id and title, as snapshots store them.

    Products and variants with a null or zero id are left out. A title that is
    not a JSON string is null. Null stock counts as 0. ``price_text`` keeps the
    source text so that callers can tell an unusable price from a missing one.
    """
    cur = current_products(product_feed).filter(F.col("id") != 0)
    v = cur.select("shop_domain", F.col("id").alias("product_id"),
                   F.when(F.col("title_is_text"), F.col("title")).alias("product_title"),
                   F.posexplode("variants").alias("variant_pos", "v"))
    return (v.filter(F.col("v.id").isNotNull() & (F.col("v.id") != 0))
            .select("shop_domain", F.col("v.id").alias("variant_id"), "product_id", "product_title",
                    F.when(F.col("v.title_is_text"), F.col("v.title")).alias("variant_title"),
                    money(F.col("v.price")).alias("price"),
                    F.coalesce(F.col("v.inventory_quantity"), F.lit(0)).cast("int").alias("inventory_quantity"),
                    F.col("v.price").alias("price_text")))


def valid_line(variant_id="variant_id", quantity="quantity"):
    """A sale line with a real variant (not null or 0) and a positive quantity."""
    return F.col(variant_id).isNotNull() & (F.col(variant_id) != 0) & (F.col(quantity) > 0)


def order_lines(order_feed: DataFrame) -> DataFrame:
    """Valid lines of current order copies; repeated lines of one variant stay separate."""
    cur = current_orders(order_feed)
    lines = cur.select("shop_domain", F.col("id").alias("order_id"), "created_at",
                       F.posexplode("line_items").alias("line_pos", "l"))
    return (lines.select("shop_domain", "order_id", F.col("line_pos").cast("int"),
                         F.col("l.variant_id").alias("variant_id"), F.col("l.quantity").alias("quantity"),
                         "created_at")
            .filter(valid_line()))


def units_sold_from_feed(order_feed: DataFrame, as_of, days: int = 30, *, name: str = "units") -> DataFrame:
    """Units per (shop, variant) from valid lines of current orders created in the window.

    Two lines of one variant in one order add up.
    """
    cur = current_orders(order_feed).filter(in_window("created_at", as_of, days))
    lines = cur.select("shop_domain", F.explode("line_items").alias("l")).select(
        "shop_domain", "l.variant_id", "l.quantity").filter(valid_line())
    return lines.groupBy(*VARIANT_KEY).agg(F.sum("quantity").cast("long").alias(name))


def list_products(product_feed: DataFrame, limit: int = 5, since_id: int | None = None,
                  updated_at_min=None) -> DataFrame:
    """A keyset page of each shop's current products: ids above ``since_id``, lowest first."""
    from pyspark.sql import Window

    from storelens.functions.values import instant_lit
    cur = current_copies(feeds.scan_products(product_feed))
    if since_id is not None:
        cur = cur.filter(F.col("id") > F.lit(since_id))
    if updated_at_min is not None:
        cur = cur.filter(F.col("updated_at") >= instant_lit(updated_at_min))
    w = Window.partitionBy("shop_domain").orderBy(F.col("id").asc())
    return (cur.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= limit)
            .select("shop_domain", "id", "title", "product_type", "updated_at"))
