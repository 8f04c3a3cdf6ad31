"""Tables in an external relational database, through Spark's JDBC source.

Reads are split into ``num_partitions`` range queries on a numeric or date column, so
a large table loads in parallel; writes declare column types and can truncate an
existing table instead of dropping it, which keeps its grants and indexes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int = 8) -> DataFrame:
    """Read ``table`` over JDBC, in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
               column_types: str | None = None, truncate: bool = True) -> None:
    """Write ``df`` to ``table``; ``overwrite`` truncates rather than drops by default."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if mode == "overwrite" and truncate:
        writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
