import pytest
from pyspark.sql import functions as F

from storelens.functions.pricing import reprice
from storelens.functions.values import iso_instant, money, positive_price, whole_days_between


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("price,pct,expected", [
    (10.50, -5, 9.97), (2.50, 5, 2.63), (100.0, -5, 95.0), (0.01, 5, 0.01), (None, -5, 0.0), (19.99, -10, 17.99),
])
def test_reprice_rounds_the_exact_binary_value(spark, price, pct, expected):
    assert one(spark, lambda c: reprice(c, pct), price, "double") == expected


def test_reprice_matches_exact_decimal_rule_on_many_prices(spark):
    from decimal import ROUND_HALF_UP, Decimal
    cents = list(range(1, 20001, 7))
    df = spark.createDataFrame([(c / 100.0,) for c in cents], "p double")
    got = {r["p"]: r["r"] for r in df.select("p", reprice(F.col("p"), -5).alias("r")).collect()}
    for c in cents:
        p = c / 100.0
        x = p * (1 + -5 / 100)
        want = float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[p] == want, (p, got[p], want)


@pytest.mark.parametrize("text,expected_utc", [
    ("2025-07-03T01:49:45+05:30", "2025-07-02T20:19:45"),
    ("2025-07-03T01:49:45Z", "2025-07-03T01:49:45"),
    ("2025-07-03 01:49:45", "2025-07-03T01:49:45"),
    ("2025-07-03T01:49:45-08:00", "2025-07-03T09:49:45"),
    ("2025-07-03", None), ("garbage", None), (None, None),
])
def test_iso_instant(spark, text, expected_utc):
    got = one(spark, iso_instant, text)
    assert (got.isoformat() if got else None) == expected_utc


@pytest.mark.parametrize("text,expected", [
    ("1.005", "1.01"), ("", None), ("abc", None), ("NaN", None), ("Infinity", None), ("12.50", "12.50"),
    (None, None), ("0.00", "0.00")])
def test_money(spark, text, expected):
    got = one(spark, money, text)
    assert (str(got) if got is not None else None) == expected


@pytest.mark.parametrize("text,expected", [
    ("10.50", 10.5), ("0.00", None), ("", None), ("abc", None), ("NaN", None), ("Infinity", None), (None, None)])
def test_positive_price(spark, text, expected):
    assert one(spark, positive_price, text) == expected


def test_whole_days_are_elapsed_24_hour_periods(spark):
    df = spark.sql("select timestamp'2026-06-30 23:00:00' a, timestamp'2026-07-01 01:00:00' b, "
                   "timestamp'2026-05-02 00:00:00' c")
    r = df.select(whole_days_between(F.col("a"), F.col("b")).alias("x"),
                  whole_days_between(F.col("c"), F.col("b")).alias("y"),
                  whole_days_between(F.col("b"), F.col("c")).alias("z")).first()
    assert (r.x, r.y, r.z) == (0, 60, -60)
