"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import new_run_dir

# Words are maximal runs of anything but space and the control characters tab to carriage return.
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table by name; only Spark opens the path, so any file system works."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared storage root and read it back.

    This cuts the lineage: later steps, and retries after a lost executor,
    start from files that every machine can read.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(name: str, df: DataFrame) -> str:
    """The name, with underscores added until no column of the DataFrame has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged."""
    folded = F.lower(text)
    return F.when(F.length(text) == F.octet_length(text), folded).otherwise(F.translate(text, UPPER, LOWER))


def partitions(spark: SparkSession) -> int:
    """How many pieces the session deals shuffled rows into."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
