"""Hourly mention counts from the post stream, dropping rows that land too late.

A row falls in the UTC hour window of its creation time and counts only if it landed
at most ``allowed_lateness`` after the window's end. Each batch records its counting
rows ``(stock, window_start, id)`` and the latest landing time it saw. A window is
final once the latest landing time passes its end plus the allowed lateness, since no
later row can count for it; each batch emits exactly the windows that became final
since the previous batch's clock (a replay recomputes the same range). If files land
out of order, a batch also re-emits any final window it added rows to, and readers
take each window's latest emission. ``flush`` emits the remaining windows when the
input is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions import times
from tickerpulse.operators.mentions import mentioned_tickers
from tickerpulse.schemas import POSTS, names
from tickerpulse.streaming import common

HOUR = 3_600 * times.MICROS_PER_SECOND


class MentionCountsStream:
    """Hourly distinct-post mention counts per watchlist ticker under ``base``."""

    def __init__(self, spark: SparkSession, base: str, watchlist: DataFrame, allowed_lateness_hours: int = 48):
        self.spark, self.base, self.watchlist = spark, base.rstrip("/"), watchlist
        self.lateness = allowed_lateness_hours * HOUR

    def path(self, part: str) -> str:
        return f"{self.base}/{part}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")

    def _counting_rows(self, batch: DataFrame) -> DataFrame:
        created = times.epoch_seconds_to_micros(F.col("created_utc"))
        start = F.floor(created / F.lit(HOUR)).cast("bigint") * F.lit(HOUR)
        rows = batch.select(*names(POSTS)).withColumn("w_us", start)
        arrival = times.instant_micros(F.col("retrieved_utc"))
        on_time = rows.where(arrival <= F.col("w_us") + F.lit(HOUR) + F.lit(self.lateness))
        m = mentioned_tickers(on_time, self.watchlist, keys=["id", "retrieved_utc"])
        return (on_time.select("id", "retrieved_utc", "w_us").join(m, ["id", "retrieved_utc"])
                .select("stock", "w_us", "id").distinct())

    def _emit(self, batch_id: int, low, high, touched: DataFrame | None = None) -> None:
        """Write the windows with ``low <= w_us < high`` (those that became final), and
        any earlier window in ``touched`` (rows that arrived after it was emitted)."""
        seen = common.read_batches(self.spark, self.path("seen"))
        if seen is None:
            return
        final = F.col("w_us") < F.lit(high)
        if low is not None:
            final = final & (F.col("w_us") >= F.lit(low))
        window = seen.where(final)
        if touched is not None and low is not None:
            corrections = touched.where(F.col("w_us") < F.lit(low)).select("stock", "w_us").distinct()
            window = window.unionByName(seen.join(corrections, ["stock", "w_us"], "left_semi"))
        counts = window.groupBy("stock", "w_us").agg(F.count_distinct("id").alias("posts"))
        common.write_batch(counts, self.path("emitted"), batch_id)

    def _clock(self, before: int | None = None):
        clocks = common.read_batches(self.spark, self.path("clock"), before=before)
        return None if clocks is None else clocks.agg(F.max("clock_us")).first()[0]

    def _bound(self, clock):
        return None if clock is None else clock - HOUR - self.lateness

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = self._counting_rows(batch)
        common.write_batch(rows, self.path("seen"), batch_id)
        clock = batch.agg(F.max(times.instant_micros(F.col("retrieved_utc"))).alias("clock_us"))
        common.write_batch(clock, self.path("clock"), batch_id)
        low, high = self._bound(self._clock(before=batch_id)), self._bound(self._clock())
        if high is not None:
            touched = common.read_batches(self.spark, self.path("seen")).where(F.col(common.BATCH) == batch_id)
            self._emit(batch_id, low, max(high, low) if low is not None else high, touched)

    def flush(self, batch_id: int = 2 ** 31 - 1) -> None:
        """Emit every window not yet emitted, once the input is complete."""
        self._emit(batch_id, self._bound(self._clock()), 2 ** 62)

    def start(self, stream: DataFrame, available_now: bool = True, processing_time: str | None = None):
        return common.start(stream, self.handle, self.checkpoint, available_now, processing_time)

    def read(self) -> DataFrame:
        """Each window's latest emission (a correction replaces an earlier count)."""
        emitted = common.read_batches(self.spark, self.path("emitted"))
        latest = (emitted.groupBy("stock", "w_us")
                  .agg(F.max_by("posts", F.col(common.BATCH)).alias("posts")))
        return latest.select(F.col("stock").alias("ticker"),
                             times.micros_to_ntz(F.col("w_us")).alias("window_start"), "posts")
