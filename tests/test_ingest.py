"""Daily ingest on made-up pages: first total stays, last quantity wins, zero edits are ignored."""

import tempfile

from pyspark.sql import functions as F

from storelens.plans import maintain
from storelens.sources.store import TableStore
from tests.helpers import AS_OF, pages

SHOP = "a.example"


def order(total, lines):
    return {"id": 7, "created_at": "2026-06-20T00:00:00Z", "updated_at": "2026-06-20T00:00:00Z",
            "total_price": total, "line_items": [{"variant_id": 5, "quantity": q} for q in lines]}


def test_ingest_hand_worked_cases(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    pages(spark, [(SHOP, 1, {"orders": [order("10.00", [2, 3])]}), (SHOP, 2, {"orders": [order("99.00", [4])]}),
                  (SHOP, 3, {"orders": [order("55.00", [0])]}),
                  (SHOP, 4, {"orders": [dict(order("", []), id=8, line_items={"variant_id": 5})]})]) \
        .write.parquet(f"{folder}/order_feed")
    pages(spark, [(SHOP, 1, {"products": [{"id": 1, "title": "P", "variants": [
        {"id": 5, "title": "V", "price": "3.00", "inventory_quantity": 9}, {"id": 6, "price": "abc"}]}]})]) \
        .write.parquet(f"{folder}/product_feed")
    store = TableStore(spark, folder, f"{folder}/run")
    counters = maintain.ingest_daily(store, AS_OF, 120).first()
    assert (counters.orders_seen, counters.items_offered, counters.snapshots_written) == (4, 3, 2)
    orders = {r.id: r for r in store.read("shop_orders").collect()}
    assert str(orders[7].total_price) == "10.00" and orders[8].total_price is None
    assert [(r.order_id, r.variant_id, r.quantity) for r in store.read("order_items").collect()] == [(7, 5, 4)]
    snaps = store.read("variant_snapshots").collect()
    assert [(r.variant_id, str(r.price), r.inventory_quantity) for r in snaps] == [(5, "3.00", 9)]
    assert [r.shop_domain for r in store.read("shops").collect()] == [SHOP]
    # Replaying the same run replaces its own snapshot rows; a later run adds a second capture.
    maintain.append_snapshots(store, AS_OF)
    assert store.read("variant_snapshots").count() == 1
    maintain.append_snapshots(store, "2026-07-02T00:00:00Z")
    later = store.read("variant_snapshots").orderBy("id").collect()
    assert len(later) == 2 and later[1].id > later[0].id
    assert store.read("variant_snapshots").filter(F.col("captured_at").isNull()).count() == 0
