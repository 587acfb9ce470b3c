"""Page-sized catch-up rounds end where one full order sync ends."""

import tempfile

from storelens.plans import maintain, sync
from storelens.sources.store import TableStore
from tests.helpers import AS_OF, pages


def test_catch_up_equals_one_sync(spark):
    docs = [{"id": i, "name": f"#{i}", "created_at": "2026-05-01T00:00:00Z",
             "updated_at": f"2026-06-{1 + i // 2:02d}T00:00:00Z", "total_price": "1.00"} for i in range(1, 8)]
    feed = pages(spark, [("a.example", 1, {"orders": docs[:4]}), ("a.example", 2, {"orders": docs[4:]}),
                         ("b.example", 3, {"orders": [dict(d, updated_at="2026-06-01T00:00:00Z")
                                                      for d in docs[:4]]})])
    folder = tempfile.mkdtemp(prefix="catch-up-")
    feed.write.parquet(f"{folder}/order_feed")
    store = TableStore(spark, folder, f"{folder}/run")
    result = {r.shop_domain: r for r in maintain.orders_catch_up(store, AS_OF, page=3).collect()}
    one_run = sync.sync_orders(feed, store.read("order_details").limit(0), store.read("sync_state").limit(0), AS_OF)
    caught_up = store.read("order_details")
    # The law holds for shops that can progress; shop b is stuck by design.
    a_only = "shop_domain = 'a.example'"
    assert sorted(map(tuple, caught_up.filter(a_only).collect())) == \
        sorted(map(tuple, one_run.table.filter(a_only).collect()))
    # Shop a: 7 documents, three per page with repeats at the cursor, then a final unchanged round.
    a = result["a.example"]
    assert (a.rounds, a.orders_applied, a.final_cursor.isoformat()) == (4, 7, "2026-06-04T00:00:00")
    # Shop b: four documents share one time, so a page of three cannot move past it.
    assert (result["b.example"].rounds, result["b.example"].orders_applied) == (2, 3)
