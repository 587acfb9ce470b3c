"""Rule-based price and restock recommendations from landed feeds, for all shops.

Three fixed rules, the first match wins:

* sales >= 3 and stock > 10: raise the price 5%;
* no sales and stock >= 20: lower the price 5%;
* stock < 3 and some sales: restock alert, no price change.

Inputs are the current copies of variants, products and orders. Gift cards
(type exactly 'giftcard' or 'gift card', ignoring case) and variants without a
finite price above zero are never considered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.pricing import reprice
from storelens.functions.values import in_range, instant_lit, positive_price
from storelens.operators import feed_state
from storelens.operators.sales import VARIANT_KEY, in_window

# Product types that mark gift cards, compared lower-cased and untrimmed.
GIFT_CARD_TYPES = ["giftcard", "gift card"]

# Rationale sentence per rule, for format_string.
# Increase: sales, window days, stock, percent.
RATIONALE_INCREASE = ("Units sold: %s over %s days; units in stock: %s. "
                      "Demand is steady, so try a price %s%% higher.")
# Decrease: window days, stock.
RATIONALE_DECREASE = ("Nothing sold over %s days; units in stock: %s. "
                      "Try a price 5%% lower for a while to get it moving.")
# Restock: stock, sales, window days.
RATIONALE_RESTOCK = "Units in stock: %s; units sold: %s over %s days. Reorder before it runs out."


def rule_eligible_variants(variant_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Current variants the rules may act on, with product type, numeric price and stock."""
    variants = feed_state.current_variants(variant_feed)
    products = feed_state.current_products(product_feed).select(
        "shop_domain", F.col("id").alias("product_id"), F.col("product_type").alias("_ptype"))
    joined = variants.join(products, ["shop_domain", "product_id"], "left")
    ptype = F.coalesce(F.col("_ptype"), F.lit(""))
    return (joined
            .withColumn("product_type", ptype)
            .withColumn("price_num", positive_price(F.col("price")))
            .filter(~F.lower(F.col("product_type")).isin(GIFT_CARD_TYPES) & F.col("price_num").isNotNull())
            .select("shop_domain", F.col("id").alias("variant_id"), "product_id", "product_type",
                    F.col("price_num").alias("price"),
                    F.coalesce(F.col("inventory_quantity"), F.lit(0)).cast("long").alias("stock"),
                    "sku", "title", "page_seq", "pos"))


def recommendations(variant_feed: DataFrame, product_feed: DataFrame, order_feed: DataFrame, as_of,
                    window_days: int = 30) -> DataFrame:
    """At most one action per eligible variant, with suggested price and rationale, in no set order."""
    days = in_range("window_days", window_days, 1, 90)
    eligible = rule_eligible_variants(variant_feed, product_feed)
    sold = feed_state.units_sold_from_feed(order_feed, as_of, days, name="sales")
    v = eligible.join(sold, VARIANT_KEY, "left").withColumn("sales", F.coalesce("sales", F.lit(0)).cast("long"))
    sales, stock = F.col("sales"), F.col("stock")
    kind = (F.when((sales >= 3) & (stock > 10), F.lit("price_increase"))
            .when((sales == 0) & (stock >= 20), F.lit("price_decrease"))
            .when((stock < 3) & (sales > 0), F.lit("restock_alert")))
    pct = F.when(F.col("type") == "price_increase", F.lit(5)).when(F.col("type") == "price_decrease", F.lit(-5))
    d = F.lit(days)
    rationale = (F.when(F.col("type") == "price_increase",
                        F.format_string(RATIONALE_INCREASE, sales, d, stock, F.lit(5)))
                 .when(F.col("type") == "price_decrease", F.format_string(RATIONALE_DECREASE, d, stock))
                 .otherwise(F.format_string(RATIONALE_RESTOCK, stock, sales, d)))
    out = (v.withColumn("type", kind).filter(F.col("type").isNotNull())
           .withColumn("suggested_change_pct", pct.cast("int")))
    return (out.select(
        "shop_domain", "variant_id", "product_id", "sku", "title",
        F.col("price").alias("current_price"),
        F.col("stock").alias("inventory_quantity"),
        F.lit(days).cast("int").alias("sales_window_days"),
        F.col("sales").alias("sales_in_window"),
        "type",
        F.when(F.col("suggested_change_pct").isNotNull(),
               reprice(F.col("price"), F.col("suggested_change_pct"))).alias("suggested_price"),
        "suggested_change_pct", "product_type",
        rationale.alias("rationale"),
    ))


RULE_COLUMNS = ["shop_domain", "variant_id", "product_id", "sku", "title", "current_price",
                "inventory_quantity", "sales_in_window"]


def price_increases(recs: DataFrame) -> DataFrame:
    return recs.filter(F.col("type") == "price_increase").select(
        *RULE_COLUMNS, "suggested_price", "suggested_change_pct")


def price_decreases(recs: DataFrame) -> DataFrame:
    return recs.filter(F.col("type") == "price_decrease").select(
        *RULE_COLUMNS, "suggested_price", "suggested_change_pct")


def restock_alerts(recs: DataFrame) -> DataFrame:
    return recs.filter(F.col("type") == "restock_alert").select(*RULE_COLUMNS)


def recommendation_summary(variant_feed: DataFrame, order_feed: DataFrame, recs: DataFrame, as_of,
                           window_days: int = 30) -> DataFrame:
    """Per shop: variants and window orders the rules looked at, and actions produced."""
    days = in_range("window_days", window_days, 1, 90)
    shops = variant_feed.select("shop_domain").union(order_feed.select("shop_domain")).distinct()
    variants = (feed_state.feeds.scan_variants(variant_feed).filter(F.col("id").isNotNull())
                .select("shop_domain", "id").distinct()
                .groupBy("shop_domain").agg(F.count(F.lit(1)).alias("variants_considered")))
    orders = (feed_state.current_orders(order_feed).filter(in_window("created_at", as_of, days))
              .groupBy("shop_domain").agg(F.count(F.lit(1)).alias("orders_considered")))
    generated = recs.groupBy("shop_domain").agg(F.count(F.lit(1)).alias("generated"))
    out = shops.join(variants, "shop_domain", "left").join(orders, "shop_domain", "left") \
        .join(generated, "shop_domain", "left")
    return out.select("shop_domain",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["variants_considered", "orders_considered", "generated"]],
                      F.lit(days).cast("int").alias("window_days"))


def recommendation_labels(recs: DataFrame) -> DataFrame:
    """Display texts: action name, heading with SKU, price line and signed percentage."""
    def dollars(c):
        # Of binary fractions only eighths can lie halfway between two cents; they are rounded up, not to even cents.
        up = F.when(c * 8 == F.floor(c * 8), c + 0.001).otherwise(c)
        return F.concat(F.lit("$"), F.call_function("format_number", up, F.lit("0.00")))

    action = F.regexp_replace(F.col("type"), "_", " ")
    has_sku = F.col("sku").isNotNull() & (F.col("sku") != "")
    heading = F.concat(action, F.lit(" — "), F.coalesce(F.col("title"), F.lit("")), F.lit(" "),
                       F.when(has_sku, F.concat(F.lit("("), F.col("sku"), F.lit(")"))).otherwise(F.lit("")))
    pct = F.col("suggested_change_pct")
    return recs.select(
        "shop_domain", "variant_id",
        action.alias("action_label"),
        heading.alias("heading"),
        dollars(F.col("current_price")).alias("price_label"),
        F.when(F.col("suggested_price").isNotNull(), dollars(F.col("suggested_price"))).alias("suggested_label"),
        F.when(F.col("suggested_price").isNull(), None)
         .when(pct > 0, F.concat(F.lit("+"), pct.cast("string"), F.lit("%")))
         .otherwise(F.concat(pct.cast("string"), F.lit("%"))).alias("pct_label"),
    )


def log_rows(recs: DataFrame, as_of, window_days: int = 30) -> DataFrame:
    """Recommendations in the stored log shape, one row per recommendation.

    The id is the run time in microseconds, shifted to leave room for a
    per-run sequence: ids grow with later runs for the same variant, and
    within one run the (shop, variant) pair already makes a row unique.
    A price too large for the log is null there.
    """
    run_micros = F.unix_micros(instant_lit(as_of))
    return recs.select(
        run_micros.alias("id"),
        "shop_domain", "variant_id",
        F.col("type").alias("rec_type"),
        F.col("current_price").try_cast("decimal(12,2)").alias("current_price"),
        F.col("suggested_price").try_cast("decimal(12,2)").alias("suggested_price"),
        F.col("suggested_change_pct").cast("double").alias("change_pct"),
        "rationale",
        F.lit(int(window_days)).cast("int").alias("window_days"),
        instant_lit(as_of).alias("created_at"),
    )
