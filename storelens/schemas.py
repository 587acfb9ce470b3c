"""Schemas of the stored tables, and the typed fields of landed documents.

Stored tables are read from Parquet with these schemas; documents inside
landed pages are decoded field by field with the declared types below, never
with an inferred schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHOPS = T.StructType([
    T.StructField("shop_domain", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("scope", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

INSTALLS = T.StructType([
    T.StructField("shop_domain", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("installed_at", T.TimestampType()),
])

SYNC_STATE = T.StructType([
    T.StructField("shop_domain", T.StringType()),
    T.StructField("orders_cursor", T.TimestampType()),
    T.StructField("variants_cursor", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("shop_domain", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("total_price", T.DecimalType(18, 2)),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("variant_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])

VARIANT_SNAPSHOTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("shop_domain", T.StringType()),
    T.StructField("variant_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("inventory_quantity", T.IntegerType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("variant_title", T.StringType()),
])

ORDER_DETAILS = T.StructType([
    T.StructField("shop_domain", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at_shop", T.TimestampType()),
    T.StructField("updated_at_shop", T.TimestampType()),
    T.StructField("financial_status", T.StringType()),
    T.StructField("fulfillment_status", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("total_price", T.DecimalType(18, 2)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("shop_domain", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("updated_at_shop", T.TimestampType()),
])

VARIANTS = T.StructType([
    T.StructField("shop_domain", T.StringType()),
    T.StructField("variant_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("compare_at_price", T.DecimalType(12, 2)),
    T.StructField("position", T.IntegerType()),
    T.StructField("inventory_quantity", T.IntegerType()),
    T.StructField("inventory_policy", T.StringType()),
    T.StructField("requires_shipping", T.BooleanType()),
    T.StructField("taxable", T.BooleanType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("option1", T.StringType()),
    T.StructField("option2", T.StringType()),
    T.StructField("option3", T.StringType()),
    T.StructField("created_at_shop", T.TimestampType()),
    T.StructField("updated_at_shop", T.TimestampType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

REC_LOGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("shop_domain", T.StringType()),
    T.StructField("variant_id", T.LongType()),
    T.StructField("rec_type", T.StringType()),
    T.StructField("current_price", T.DecimalType(12, 2)),
    T.StructField("suggested_price", T.DecimalType(12, 2)),
    T.StructField("change_pct", T.DoubleType()),
    T.StructField("rationale", T.StringType()),
    T.StructField("window_days", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

# Up to which batch the stored tables hold each stream, named by its folder.
STREAM_BATCHES = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("batch_id", T.IntegerType()),
])

PAGES = T.StructType([
    T.StructField("shop_domain", T.StringType()),
    T.StructField("page_seq", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Stored table schemas by table name.
TABLES = {
    "shops": SHOPS,
    "installs": INSTALLS,
    "sync_state": SYNC_STATE,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "variant_snapshots": VARIANT_SNAPSHOTS,
    "current_snapshots": VARIANT_SNAPSHOTS,  # The newest snapshot of every variant.
    "order_details": ORDER_DETAILS,
    "products": PRODUCTS,
    "variants": VARIANTS,
    "rec_logs": REC_LOGS,
    "stream_batches": STREAM_BATCHES,
    "order_feed": PAGES,
    "product_feed": PAGES,
    "variant_feed": PAGES,
    "account_feed": PAGES,
}

# Typed fields of landed documents: (output column, JSON field, Spark type).
# "string" fields take any JSON scalar as its text; numeric fields also accept
# quoted digits.
ORDER_FIELDS = [
    ("id", "id", "bigint"),
    ("name", "name", "string"),
    ("created_at", "created_at", "instant"),
    ("updated_at", "updated_at", "instant"),
    ("financial_status", "financial_status", "string"),
    ("fulfillment_status", "fulfillment_status", "string"),
    ("currency", "currency", "string"),
    ("total_price", "total_price", "string"),
    ("customer_id", "customer.id", "bigint"),
]

PRODUCT_FIELDS = [
    ("id", "id", "bigint"),
    ("title", "title", "string"),
    ("product_type", "product_type", "string"),
    ("status", "status", "string"),
    ("created_at", "created_at", "instant"),
    ("updated_at", "updated_at", "instant"),
]

VARIANT_FIELDS = [
    ("id", "id", "bigint"),
    ("product_id", "product_id", "bigint"),
    ("title", "title", "string"),
    ("sku", "sku", "string"),
    ("price", "price", "string"),
    ("compare_at_price", "compare_at_price", "string"),
    ("position", "position", "int"),
    ("inventory_item_id", "inventory_item_id", "bigint"),
    ("inventory_quantity", "inventory_quantity", "int"),
    ("inventory_policy", "inventory_policy", "string"),
    ("requires_shipping", "requires_shipping", "boolean"),
    ("taxable", "taxable", "boolean"),
    ("barcode", "barcode", "string"),
    ("option1", "option1", "string"),
    ("option2", "option2", "string"),
    ("option3", "option3", "string"),
    ("created_at", "created_at", "instant"),
    ("updated_at", "updated_at", "instant"),
]

SHOP_FIELDS = [
    ("name", "name", "string"),
    ("email", "email", "string"),
    ("plan_display_name", "plan_display_name", "string"),
]
