"""Landed price payloads in the provider's JSON layout.

One JSON document per fetch of one symbol's daily history::

    {"Meta Data": {"2. Symbol": "ZAPP"},
     "Time Series (Daily)": {"2022-06-01": {"1. open": "12.0000", "2. high": "...", ...}}}

The document is read with a declared schema (the daily series as a map from date to
a map of field to text) and exploded into one row per bar, in the same layout as the
``price_bars`` table, so the price jobs take either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.schemas import PRICE_BARS, names

# Provider field names, in provider order, and the bar column each one feeds.
PROVIDER_FIELDS = {
    "1. open": "open",
    "2. high": "high",
    "3. low": "low",
    "4. close": "close",
    "5. adjusted close": "adjusted_close",
    "6. volume": "volume",
    "7. dividend amount": "dividend_amount",
    "8. split coefficient": "split_coefficient",
}

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("Meta Data", T.MapType(T.StringType(), T.StringType())),
    T.StructField("Time Series (Daily)", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
])


def read_price_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Bars of every landed JSON payload under ``path``, in the ``price_bars`` layout.

    Each file is one payload; ``payload_id`` is a hash of the file name and
    ``fetched_utc`` the file's modification time, as the landing process records them.
    """
    docs = (spark.read.schema(PAYLOAD_SCHEMA).option("multiLine", True).json(path)
            .select("*", F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.file_modification_time").alias("fetched_utc")))
    bars = docs.select(
        F.xxhash64("_file").alias("payload_id"),
        F.col("`Meta Data`")["2. Symbol"].alias("symbol"),
        "fetched_utc",
        F.explode(F.col("`Time Series (Daily)`")).alias("bar_date", "fields"))
    by_column = {c: p for p, c in PROVIDER_FIELDS.items()}
    return bars.select(*[F.col("fields")[by_column[c]].alias(c) if c in by_column else F.col(c)
                         for c in names(PRICE_BARS)])


def write_price_payloads(bars: DataFrame, path: str) -> None:
    """Write ``price_bars`` rows back as one JSON payload per ``payload_id``.

    The inverse of :func:`read_price_payloads` for the bar fields; used to land
    payloads in the provider layout.
    """
    fields = F.create_map(*[x for k, v in PROVIDER_FIELDS.items() for x in (F.lit(k), F.col(v))])
    per_payload = (bars.groupBy("payload_id", "symbol")
                   .agg(F.map_from_entries(F.collect_list(F.struct("bar_date", fields))).alias("series")))
    docs = per_payload.select("payload_id", F.to_json(F.struct(
        F.create_map(F.lit("2. Symbol"), F.col("symbol")).alias("Meta Data"),
        F.col("series").alias("Time Series (Daily)"))).alias("value"))
    docs.repartition("payload_id").write.mode("errorifexists").partitionBy("payload_id").text(path)
