"""Read landed tables with their declared schemas.

A table ``name`` under a folder ``root`` is the Parquet data at ``root/name.parquet``
(a file or a folder of files). Reading with the declared schema means no inference
pass and no surprise types; Catalyst still prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.schemas import SOURCE_TABLES


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``, with its declared schema when it has one."""
    reader = spark.read
    schema = SOURCE_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """The watchlist's ``ticker`` and ``name`` columns."""
    return read_table(spark, root, "watchlist").select("ticker", "name")
