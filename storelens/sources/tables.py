"""Reading stored tables and bringing them to the current schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens import schemas


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system its path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Path of a stored table: ``<base>/<name>.parquet`` if present, else ``<base>/<name>``."""
    single = os.path.join(base, f"{name}.parquet")
    return single if exists(spark, single) else os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table as it is on disk (legacy columns included)."""
    return spark.read.parquet(table_path(spark, base, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, adding missing ones as typed nulls."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the stored schema of ``name``."""
    return spark.createDataFrame([], schemas.TABLES[name])


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table in its current shape.

    Legacy order tables get their id healed from ``order_id``; every table is
    conformed to its declared schema so later plans see one shape.
    """
    df = read_table(spark, base, name)
    if name == "shop_orders":
        from storelens.operators.maintenance import heal_orders
        df = heal_orders(df)
    return conform(df, schemas.TABLES[name])
