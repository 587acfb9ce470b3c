"""Builders for small made-up tables used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from storelens import schemas

UTC = dt.timezone.utc
AS_OF = "2026-07-01T00:00:00Z"
AS_OF_DT = dt.datetime(2026, 7, 1, tzinfo=UTC)


def ts(days_before: float = 0, **delta) -> dt.datetime:
    """An instant ``days_before`` days (plus ``delta``) before the reporting instant."""
    return AS_OF_DT - dt.timedelta(days=days_before, **delta)


def pages(spark, rows):
    """Landed pages from (shop, page_seq, body) where body is a dict/list (dumped) or raw text."""
    out = []
    for shop, seq, body in rows:
        text = body if isinstance(body, str) else json.dumps(body)
        out.append((shop, seq, ts(1), text))
    return spark.createDataFrame(out, schemas.PAGES)


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])
