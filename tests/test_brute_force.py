"""Feed reports against a plain-Python reading of the same landed pages (sf0.01 and the odd tables)."""

import datetime as dt
import json
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from storelens import jobs

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$")


def instant(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    frac_ok = m.group(2)[:15]
    return dt.datetime.fromisoformat(f"{m.group(1)}T{frac_ok}{(m.group(3) or 'Z').replace('Z', '+00:00')}")


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[+-]?\d+", v.strip()):
        return int(v)
    return None


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def documents(base, feed, member):
    table = pq.read_table(os.path.join(base, f"{feed}.parquet")).to_pylist()
    seen = set()
    for row in table:
        if row["page_seq"] in seen:
            continue
        seen.add(row["page_seq"])
        try:
            body = json.loads(row["body"])
        except ValueError:
            continue
        items = body.get(member) if isinstance(body, dict) else None
        if not isinstance(items, list):
            continue
        for pos, doc in enumerate(items):
            if isinstance(doc, dict):
                yield row["shop_domain"], row["page_seq"], pos, doc


def current(docs):
    best = {}
    for shop, seq, pos, doc in docs:
        if as_int(doc.get("id")) is None:
            continue
        t = instant(doc.get("updated_at"))
        key = (shop, as_int(doc.get("id")))
        rank = (t is not None, t or AS_OF, seq, pos)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, doc)
    return {k: v[1] for k, v in best.items()}


def price_number(text):
    try:
        d = Decimal(as_text(text))
    except (InvalidOperation, TypeError):
        return None
    return float(d) if d.is_finite() and d > 0 else None


def cents(x):
    return float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def brute_recommendations(base, days=30):
    variants = current(documents(base, "variant_feed", "variants"))
    products = current(documents(base, "product_feed", "products"))
    orders = current(documents(base, "order_feed", "orders"))
    cutoff = AS_OF - dt.timedelta(days=days)
    sales = defaultdict(int)
    for (shop, _), o in orders.items():
        created = instant(o.get("created_at"))
        lines = o.get("line_items")
        if created is None or created < cutoff or not isinstance(lines, list):
            continue
        for li in lines:
            if not isinstance(li, dict):
                continue
            vid, q = as_int(li.get("variant_id")), as_int(li.get("quantity"))
            if vid and q is not None and q > 0:
                sales[(shop, vid)] += q
    out = {}
    for (shop, vid), v in variants.items():
        p = products.get((shop, as_int(v.get("product_id"))))
        ptype = (p.get("product_type") if p else None) or ""
        if not isinstance(ptype, str):
            ptype = as_text(ptype)
        if ptype.lower() in ("giftcard", "gift card"):
            continue
        price = price_number(v.get("price"))
        if price is None:
            continue
        stock = as_int(v.get("inventory_quantity")) or 0
        s = sales[(shop, vid)]
        if s >= 3 and stock > 10:
            out[(shop, vid)] = ("price_increase", cents(price * 1.05))
        elif s == 0 and stock >= 20:
            out[(shop, vid)] = ("price_decrease", cents(price * (1 + -5 / 100)))
        elif stock < 3 and s > 0:
            out[(shop, vid)] = ("restock_alert", None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_match_plain_python(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    want = brute_recommendations(base)
    got = {(r.shop_domain, r.variant_id): (r.type, r.suggested_price)
           for r in jobs.recommendations(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inventory_units_match_plain_python(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    totals = defaultdict(lambda: [0, 0])
    for (shop, _), v in current(documents(base, "variant_feed", "variants")).items():
        totals[shop][0] += 1
        totals[shop][1] += as_int(v.get("inventory_quantity")) or 0
    got = {r.shop_domain: [r.variants, r.inventory_units] for r in jobs.inventory_units(spark, base).collect()}
    assert got == dict(totals)
