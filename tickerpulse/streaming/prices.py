"""Merge price payloads into the merged price history as they land.

Each batch is merged into the current table by (ticker, trade_date) with the
latest-fetch-wins rule and the result swapped in as a new version. The rule is
commutative and idempotent, so payloads arriving out of order, twice, or replayed
after a restart leave the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.operators import prices as PR
from tickerpulse.sources import store
from tickerpulse.streaming import common


class PriceMergeStream:
    """Maintains ``prices_merged`` under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        self.tables = store.TableStore(spark, f"{self.base}/tables")

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.tables.read("prices_merged") if self.tables.exists("prices_merged") else None
        merged = PR.upsert_prices(PR.parse_bars(batch), existing)
        self.tables.replace("prices_merged", merged)

    def start(self, stream: DataFrame, available_now: bool = True, processing_time: str | None = None):
        return common.start(stream, self.handle, self.checkpoint, available_now, processing_time)

    def read(self) -> DataFrame:
        return self.tables.read("prices_merged")
