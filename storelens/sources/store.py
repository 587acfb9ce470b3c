"""Run-scoped table storage for jobs that maintain tables.

A job reads its inputs from a base folder (or an earlier run), computes each
next table as a DataFrame, and writes it to a fresh folder of its own run,
``<run>/<n>-<table>``, so no plan ever overwrites a path it is reading.
Appends (snapshots, logs, first-write orders) are written as new folders beside the base table
and read as a union. Upserted tables are split into parts by a hash of their key: an upsert
writes only the parts that its keys fall into, and the files of all others stay as they are. Reading a table back after writing it cuts the lineage,
so later steps and retries after a lost executor start from stored files.
A run is complete only once ``<run>/_COMMITTED`` exists: a failed run leaves
no committed tables behind. That file names the folders of the run's tables, so
the next run can start ``after`` it: stored tables come from there, newly landed
feeds from the base folder.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import schemas
from storelens.operators.keyed import upsert
from storelens.session import new_run_dir
from storelens.sources.feeds import landed, page_health
from storelens.sources.tables import conform, empty_table, exists, load, read_table, table_path

COMMITTED = ("table_name string, path string, appended array<string>, "
             "parts int, part_paths array<struct<part: int, path: string>>")

# Feeds and the array of documents that their pages carry.
DOCUMENTS = {"order_feed": "orders", "product_feed": "products", "variant_feed": "variants", "account_feed": "customers"}


class TableStore:
    """Tables of one job run: base tables, overridden by those of the run ``after`` which it starts and by its own.

    ``parts`` is the number of parts of upserted tables; a good part holds about 1 GB. A table stored with
    another number is split anew by its next upsert.
    """

    def __init__(self, spark: SparkSession, base: str, run_dir: str | None = None, job: str = "run",
                 after: str | None = None, parts: int = 32):
        self.spark = spark
        self.base = base
        self.run_dir = run_dir or new_run_dir(spark, job)
        self._written: dict[str, str] = {}
        self._appended: dict[str, list[str]] = {}
        self.parts = parts
        self._parts: dict[str, tuple[int, dict[int, str]]] = {}
        self._documents: dict[str, DataFrame] = {}
        self._shared: tuple[TableStore, datetime] | None = None
        self._landed: dict[str, DataFrame] = {}
        self._seq = 0
        if after:
            for r in spark.read.schema(COMMITTED).json(os.path.join(after, "_COMMITTED")).collect():  # a row per table
                if r.appended:
                    self._appended[r.table_name] = r.appended
                if r.path:
                    self._written[r.table_name] = r.path
                if r.parts:
                    self._parts[r.table_name] = r.parts, {x.part: x.path for x in r.part_paths}

    def _path(self, name: str) -> str:
        self._seq += 1
        return os.path.join(self.run_dir, f"{self._seq:03d}-{name}")

    def has_base(self, name: str) -> bool:
        return exists(self.spark, table_path(self.spark, self.base, name))

    def read(self, name: str) -> DataFrame:
        """The table as the run currently sees it, in its declared schema."""
        if name in self._parts:
            df = self._read_parts(name, self._parts[name][1].values())
        elif name in self._written:
            df = conform(self.spark.read.parquet(self._written[name]), schemas.TABLES[name])
        elif self.has_base(name):
            df = load(self.spark, self.base, name)
        else:
            df = empty_table(self.spark, name)
        if added := self._appended.get(name):
            df = df.unionByName(conform(self.spark.read.parquet(*added), schemas.TABLES[name]))
        return df

    def _read_parts(self, name: str, paths: Iterable[str]) -> DataFrame:
        if not (paths := list(paths)):
            return empty_table(self.spark, name)
        return self.spark.read.schema(schemas.TABLES[name]).parquet(*paths)

    def has(self, name: str) -> bool:
        return self._own(name) or self.has_base(name)

    def _own(self, name: str) -> bool:
        return name in self._written or name in self._appended or name in self._parts

    def as_stored(self, name: str) -> DataFrame:
        """The table with all columns it was stored with, legacy ones included."""
        if name in self._written and name not in self._appended:
            return self.spark.read.parquet(self._written[name])
        if self._own(name) or not self.has_base(name):
            return self.read(name)
        return read_table(self.spark, self.base, name)

    def is_current(self, name: str) -> bool:
        """Whether the table exists and was stored with just its declared columns."""
        declared = [(f.name, f.dataType) for f in schemas.TABLES[name].fields]
        return self.has(name) and \
            [(f.name, f.dataType) for f in self.as_stored(name).schema.fields] == declared

    def documents(self, feed: str) -> DataFrame:
        """The documents of a landed feed, parsed once and stored for all steps of the run.

        Pages are spread evenly first: a file of large pages may be readable by one task only, and so would be the
        documents made from it.
        """
        if feed not in self._documents:
            if self._shared:
                other, before = self._shared
                self._documents[feed] = other.documents(feed).filter(F.col("landed_at") < F.lit(before))
            else:
                pages = self.read(feed).hint("rebalance")
                self._landed[feed] = self.write_side(f"{feed}_documents", landed(pages, DOCUMENTS[feed]))
                self._documents[feed] = self._landed[feed].filter("pos IS NOT NULL").drop("problem")
        return self._documents[feed]

    def write_health(self, feed: str) -> DataFrame:
        """Store the numbers of pages and bad pages per shop, which parsing the feed has found."""
        self.documents(feed)
        return self.write_side(f"{feed}_health", page_health(self._landed[feed]))

    def share_documents(self, other: TableStore, landed_before: datetime) -> None:
        """Take the parsed documents of another run, as far as their pages landed before a time."""
        self._shared = other, landed_before

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write the next state of a table to a new folder and read it back."""
        path = self._path(name)
        df.write.mode("errorifexists").parquet(path)
        self._written[name] = path
        self._appended.pop(name, None)
        self._parts.pop(name, None)
        return self.read(name)

    def upsert(self, name: str, changes: DataFrame, keys: Sequence[str], *, update: Sequence[str],
               insert: Sequence[str] | None = None) -> DataFrame:
        """Write changes (one row per key) into a table, part by part; returns the next table.

        Only the parts with changed keys are read and written again. A table that has no parts yet is
        split once. The numbers of the parts touched, at most ``parts`` of them, reach the driver.
        """
        types = {f.name: f.dataType for f in schemas.TABLES[name].fields}
        part = F.pmod(F.xxhash64(*[F.col(k).cast(types[k]) for k in keys]), F.lit(self.parts)).cast("int").alias("part")
        changes = self.write_side(f"{name}_changes", changes)
        split = name in self._parts and self._parts[name][0] == self.parts and name not in self._appended
        known = self._parts[name][1] if split else {}
        touched = [r.part for r in changes.select(part).distinct().collect()]
        if split and not touched:
            return self.read(name)
        current = self._read_parts(name, [known[p] for p in touched if p in known]) if split else self.read(name)
        path = self._path(name)
        (upsert(current, changes, keys, update=update, insert=insert).select("*", part).hint("rebalance", "part")
         .write.partitionBy("part").parquet(path))
        if not split:
            touched = [r.part for r in self.spark.read.schema("part int").parquet(path).distinct().collect()]
        self._parts[name] = self.parts, {**known, **{p: os.path.join(path, f"part={p}") for p in touched}}
        self._written.pop(name, None)
        self._appended.pop(name, None)
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows added to a table to a new folder; returns the stored rows."""
        path = self._path(name)
        rows.write.mode("errorifexists").parquet(path)
        self._appended.setdefault(name, []).append(path)
        return self.spark.read.parquet(path)

    def write_side(self, name: str, df: DataFrame) -> DataFrame:
        """Write a side output (quarantine, report) of the run and read it back."""
        path = self._path(name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _part_list(self, name: str) -> tuple[int | None, list[tuple[int, str]]]:
        parts, paths = self._parts.get(name, (None, {}))
        return parts, list(paths.items())

    def commit(self) -> None:
        """Mark the run complete and name its tables; until then none of them count as written."""
        rows = [(n, self._written.get(n), self._appended.get(n, []), *self._part_list(n))
                for n in {**self._written, **self._appended, **self._parts}]
        self.spark.createDataFrame(rows, COMMITTED).coalesce(1) \
            .write.mode("errorifexists").json(os.path.join(self.run_dir, "_COMMITTED"))
