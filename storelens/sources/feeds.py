"""Scans of landed store-API pages: one typed row per document.

A landed page is ``(shop_domain, page_seq, landed_at, body)`` where ``body`` is
the JSON text as fetched. Each body is parsed once into a VARIANT (a body that
is not JSON gives null; one too large for a VARIANT is read member by member,
each array element into a VARIANT of its own), the envelope array (``orders``, ``products``, ...)
is exploded with its 0-based positions, and fields are read with declared
types. A missing, null or non-array member yields no documents. Every landed
copy of a page is kept; choosing the current copy is a separate step.

Arrival order is ``(page_seq, pos)``: pages carry their landing sequence and
documents their place in the page, so "first" and "last" are well defined
without relying on Spark's row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.values import iso_instant, money
from storelens.operators.keyed import pick_per_key

PAGE_COLS = ["shop_domain", "page_seq", "landed_at"]

# Shorter bodies always fit a VARIANT, so one without a value is not JSON.
LARGE_BODY = 16 << 20


def parsed(pages: DataFrame) -> DataFrame:
    """Pages with their body parsed once: ``doc`` is null for text that is not JSON or too large for one value.

    The parser stops after the first value and ignores what follows. So the body is parsed as the first of two
    elements: text after its end breaks the list, or keeps the second element from being found in its place.
    """
    pair = pages.select(*PAGE_COLS, "body", F.try_parse_json(F.concat(F.lit("["), "body", F.lit(",0]"))).alias("_pair"))
    alone = (F.try_variant_get("_pair", "$[1]", "int") == 0) & F.try_variant_get("_pair", "$[2]", "variant").isNull()
    return pair.select(*PAGE_COLS, "body", F.when(alone, F.try_variant_get("_pair", "$[0]", "variant")).alias("doc"))


def _maybe_large() -> Column:
    return F.col("doc").isNull() & (F.octet_length("body") >= LARGE_BODY)


def not_json() -> Column:
    """Whether the body of a parsed page is not JSON."""
    apart = F.when(_maybe_large(), F.from_json("body", "map<string,string>"))
    return F.col("doc").isNull() & apart.isNull()


def member(name: str, kind: str = "variant") -> Column:
    """A top-level member of a parsed page, also where the page is too large for one value."""
    return (F.when(_maybe_large(), F.from_json("body", f"{name} {kind}")[name])
            .otherwise(F.try_variant_get("doc", f"$.{name}", kind)))


def field(doc: Column, path: str, kind: str) -> Column:
    """A declared-type field of a VARIANT document.

    ``instant`` reads ISO text as a timestamp; other kinds are Spark types.
    Numbers accept quoted digits, text accepts any scalar as its JSON text,
    and anything that does not fit the type is null.
    """
    if kind == "instant":
        return iso_instant(F.try_variant_get(doc, f"$.{path}", "string"))
    return F.try_variant_get(doc, f"$.{path}", kind)


def json_type(doc: Column, path: str) -> Column:
    """The JSON type name of a member (``STRING``, ``BIGINT``, ``OBJECT<...>``...), null when absent."""
    return F.schema_of_variant(F.try_variant_get(doc, f"$.{path}", "variant"))


def is_json_string(doc: Column, path: str) -> Column:
    return json_type(doc, path) == "STRING"


def typed(doc: Column, fields) -> list[Column]:
    return [field(doc, path, kind).alias(name) for name, path, kind in fields]


def documents(pages: DataFrame, name: str) -> DataFrame:
    """One row per element of the ``name`` array of each page, with its position.

    A feed that was split into documents before (see ``TableStore.documents``) is taken as it is.
    """
    if "doc" in pages.columns:
        return pages
    return (parsed(pages)
            .select(*PAGE_COLS, F.posexplode(member(name, "array<variant>")).alias("pos", "doc"))
            .withColumn("pos", F.col("pos").cast("int")))


LINE_ITEM_TYPE = "array<struct<variant_id:bigint,quantity:int>>"


def line_items(doc: Column) -> Column:
    """The order's lines as (variant_id, quantity); null when not an array."""
    arr = F.try_variant_get(doc, "$.line_items", "array<variant>")
    return F.transform(arr, lambda x: F.struct(
        F.try_variant_get(x, "$.variant_id", "bigint").alias("variant_id"),
        F.try_variant_get(x, "$.quantity", "int").alias("quantity")))


def scan_orders(order_feed: DataFrame) -> DataFrame:
    """One typed row per order document of every landed page, with lines and source."""
    d = documents(order_feed, "orders")
    return d.select("shop_domain", "page_seq", "pos", *typed(F.col("doc"), schemas.ORDER_FIELDS),
                    line_items(F.col("doc")).alias("line_items"),
                    F.to_json(F.col("doc")).alias("raw_json"))


def scan_products(product_feed: DataFrame) -> DataFrame:
    """One typed row per product document of every landed page."""
    d = documents(product_feed, "products")
    arr = F.try_variant_get(F.col("doc"), "$.variants", "array<variant>")
    return d.select("shop_domain", "page_seq", "pos", *typed(F.col("doc"), schemas.PRODUCT_FIELDS),
                    F.when(arr.isNotNull(), F.size(arr)).cast("int").alias("variant_count"))


def scan_variants(variant_feed: DataFrame) -> DataFrame:
    """One typed row per variant document of every landed page."""
    d = documents(variant_feed, "variants")
    return d.select("shop_domain", "page_seq", "pos", *typed(F.col("doc"), schemas.VARIANT_FIELDS))


def scan_customers(account_feed: DataFrame) -> DataFrame:
    """One typed row per customer document; shop documents give none."""
    d = documents(account_feed, "customers")
    return d.select("shop_domain", "page_seq", "pos",
                    field(F.col("doc"), "id", "bigint").alias("id"),
                    field(F.col("doc"), "created_at", "instant").alias("created_at"),
                    field(F.col("doc"), "orders_count", "int").alias("orders_count"),
                    money(field(F.col("doc"), "total_spent", "string"), 18, 2).alias("total_spent"))


def shop_documents(account_feed: DataFrame) -> DataFrame:
    """Account pages whose ``shop`` member is an object, with the profile fields."""
    p = parsed(account_feed)
    return (p.withColumn("shop", member("shop"))
            .filter(F.schema_of_variant(F.col("shop")).startswith("OBJECT"))
            .select("shop_domain", "page_seq", *typed(F.col("shop"), schemas.SHOP_FIELDS)))


def shop_profiles(account_feed: DataFrame) -> DataFrame:
    """Each shop's name, email and plan from its latest landed shop document."""
    docs = shop_documents(account_feed)
    return pick_per_key(docs, ["shop_domain"], [F.col("page_seq")],
                        columns=["name", "email", "plan_display_name"])


def nested_variants(product_feed: DataFrame) -> DataFrame:
    """Variants nested in product documents, with both positions and the parent document."""
    d = documents(product_feed, "products").withColumnRenamed("pos", "product_pos") \
        .withColumnRenamed("doc", "product")
    arr = F.try_variant_get(F.col("product"), "$.variants", "array<variant>")
    return (d.select("*", F.posexplode(arr).alias("variant_pos", "doc"))
            .withColumn("variant_pos", F.col("variant_pos").cast("int")))


def variant_recordset(product_feed: DataFrame) -> DataFrame:
    """Catalog rows from variants nested in products, using each variant's own product id."""
    v = nested_variants(product_feed)
    doc = F.col("doc")
    return v.select(
        "shop_domain", "page_seq", "product_pos", "variant_pos",
        field(doc, "id", "bigint").alias("variant_id"),
        field(doc, "product_id", "bigint").alias("product_id"),
        field(doc, "sku", "string").alias("sku"),
        field(doc, "title", "string").alias("title"),
        money(field(doc, "price", "string")).alias("price"),
        money(field(doc, "compare_at_price", "string")).alias("compare_at_price"),
        field(doc, "inventory_quantity", "int").alias("inventory_quantity"),
        field(doc, "inventory_policy", "string").alias("inventory_policy"),
        field(doc, "requires_shipping", "boolean").alias("requires_shipping"),
        field(doc, "taxable", "boolean").alias("taxable"),
        field(doc, "barcode", "string").alias("barcode"),
        field(doc, "created_at", "instant").alias("created_at_shop"),
        field(doc, "updated_at", "instant").alias("updated_at_shop"),
    )


def landed(pages: DataFrame, name: str) -> DataFrame:
    """``documents``, and one row without a document for every page that holds none.

    ``problem`` says why a page is bad: ``not_json``, or ``api_error`` for one with an ``errors`` member.
    """
    problem = F.when(not_json(), "not_json").when(member("errors").isNotNull(), "api_error")
    return parsed(pages).select(*PAGE_COLS, problem.alias("problem"),
                                F.posexplode_outer(member(name, "array<variant>")).alias("pos", "doc"))


def page_health(found: DataFrame) -> DataFrame:
    """Per shop, from ``landed``: pages, bodies that are not JSON, and bodies carrying an ``errors`` member."""
    return found.filter("coalesce(pos, 0) = 0").groupBy("shop_domain").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("problem") == "not_json").alias("not_json"),
        F.count_if(F.col("problem") == "api_error").alias("api_error"))
