"""Keyed-table building blocks: pick one row per key, and upsert a batch.

Picking a winner per key is ``row_number() == 1`` over the key. Spark plans
this with a partial ``WindowGroupLimit`` before the shuffle, so every map task
keeps only its best row per key: a key that holds a large share of all rows
(a hot variant, a page landed many times) sends at most one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, *, newest: bool = True,
                 columns: Sequence[str] | None = None, count_as: str | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is largest (or smallest).

    ``order`` items compare left to right, with nulls lowest. Returns the keys
    plus ``columns`` (default: all other columns) of the winning row, and
    optionally the number of rows per key as ``count_as`` (a separate hash
    aggregate, so the winner pick keeps its map-side limit).
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    ordering = [(_as_col(o).desc_nulls_last() if newest else _as_col(o).asc_nulls_first()) for o in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    picked = (df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1)
              .select(*keys, *columns))
    if not count_as:
        return picked
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as))
    return picked.join(counts, keys, "inner")


def newest_first_nulls(ts: str) -> list[Column]:
    """Ordering where a null time counts as newer than any time."""
    return [F.col(ts).isNull(), F.col(ts)]


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], *,
           update: Sequence[str], insert: Sequence[str] | None = None) -> DataFrame:
    """Next state of ``target`` after writing ``batch`` (one row per key).

    Keys present in the batch take the ``update`` columns from the batch, nulls
    included; keys new to the table also take the ``insert`` columns (default:
    the update columns). Every other target column keeps its value, and is null
    for new keys. Rows whose key is not in the batch are unchanged. The column
    choice depends on whether a batch row is present, never on ``coalesce``,
    so an incoming null overwrites a stored value.
    """
    keys = list(keys)
    insert = list(insert if insert is not None else update)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    b = batch.withColumn("_in_batch", F.lit(True)).alias("b")
    joined = t.join(b, on=keys, how="full_outer")
    in_batch = F.col("_in_batch").isNotNull()
    in_target = F.col("_in_target").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update:
            out.append(F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in insert:
            out.append(F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)
