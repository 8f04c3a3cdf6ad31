"""Keep the daily sentiment table current as scored rows reach the history.

The history is read as a file stream. For each batch the job finds the load dates it
touched, and the (ticker, post_date) keys those load dates hold now or held at the
last update (an index table remembers them, since a rebuilt load date can lose
keys). Only those keys are recomputed, from the whole stored history, and merged into
the table by version switch. Recomputing from stored rows makes a replayed batch
harmless and keeps distinct post counts exact across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.operators import rollup as R
from tickerpulse.schemas import DAILY_SENTIMENT, SCORED, names
from tickerpulse.sources import store
from tickerpulse.streaming import common

LOAD_DATE = "load_date"
KEYS = ["ticker", "post_date"]
HISTORY_SCHEMA = T.StructType(SCORED.fields + [T.StructField(LOAD_DATE, T.DateType())])


class DailySentimentStream:
    """Maintains ``daily_sentiment`` under ``base`` from a history folder."""

    def __init__(self, spark: SparkSession, base: str, history_path: str):
        self.spark, self.base, self.history_path = spark, base.rstrip("/"), history_path.rstrip("/")
        self.tables = store.TableStore(spark, f"{self.base}/tables")

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoint"

    def _history(self) -> DataFrame:
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path).where("saved_dt_utc is not null")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        loads = F.broadcast(batch.select(LOAD_DATE).distinct())  # one row per load date in the batch
        history = self._history()
        now_keys = (history.join(loads, LOAD_DATE, "left_semi")
                    .select(LOAD_DATE, F.col("stock").alias("ticker"), F.to_date("created_utc").alias("post_date"))
                    .distinct())
        index_exists = self.tables.exists("daily_index")
        keys = now_keys.select(*KEYS)
        if index_exists:
            old = self.tables.read("daily_index").join(loads, LOAD_DATE, "left_semi").select(*KEYS)
            keys = keys.unionByName(old)
        keys = store.materialize(keys.distinct())
        rows = history.withColumn("ticker", F.col("stock")).withColumn("post_date", F.to_date("created_utc"))
        affected = rows.join(keys, KEYS, "left_semi").select(*names(SCORED))
        fresh = R.daily_sentiment(affected).select(*names(DAILY_SENTIMENT))
        if self.tables.exists("daily_sentiment"):
            kept = self.tables.read("daily_sentiment").join(keys, KEYS, "left_anti")
            fresh = kept.unionByName(fresh)
        self.tables.replace("daily_sentiment", R.ordered(fresh))
        index = now_keys
        if index_exists:
            index = self.tables.read("daily_index").join(loads, LOAD_DATE, "left_anti").unionByName(now_keys)
        self.tables.replace("daily_index", index)

    def start(self, stream: DataFrame, available_now: bool = True, processing_time: str | None = None):
        return common.start(stream, self.handle, self.checkpoint, available_now, processing_time)

    def read(self) -> DataFrame:
        return self.tables.read("daily_sentiment")


def history_stream(spark: SparkSession, history_path: str, max_files: int | None = None) -> DataFrame:
    """The history folder (partitioned by load date) as a file stream."""
    reader = spark.readStream.schema(HISTORY_SCHEMA).option("basePath", history_path)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(history_path)
