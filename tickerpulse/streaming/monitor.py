"""Incremental monitor: score each landing day from its own rows as files land.

Each batch first records its raw rows under ``landed/batch_id=<id>`` (partitioned by
landing date). It then recomputes every landing day the batch touched from all rows
recorded for that day, and replaces that day's partition of the history. A day split
over several batches is therefore recomputed whole, a replayed batch rewrites the
same rows, and the final history does not depend on how the input was batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions import times
from tickerpulse.operators import posts as P
from tickerpulse.operators.dims import small_side
from tickerpulse.operators.mentions import mentioned_tickers
from tickerpulse.operators.search import check_limit, top_n_per_group
from tickerpulse.plans import monitor as M
from tickerpulse.schemas import HISTORY, POSTS, SCORED, names
from tickerpulse.sources import store
from tickerpulse.streaming import common

LANDING_DATE = "landing_date"
LOAD_DATE = "load_date"


def landing_date(ts_col: str = "retrieved_utc"):
    """The UTC calendar date a row landed on."""
    return F.to_date(times.instant_to_utc_ntz(F.col(ts_col)))


def monitor_days(rows: DataFrame, watchlist: DataFrame, lexicon: DataFrame, lemmas: DataFrame,
                 word_lists: DataFrame, limit: int = 100) -> DataFrame:
    """Scored rows of the monitor for every landing day in ``rows``, each from its own rows.

    Per day: exact copies once, each post's latest row that day, self posts, the newest
    ``limit`` per ticker by creation time then id, pinned dropped after the limit,
    ``saved_dt_utc`` the day's midnight. Tickers are matched where the posts are read, and
    only the rows that are kept fetch their text.
    """
    check_limit(limit)
    day_rows = rows.select(*names(POSTS)).withColumn(LANDING_DATE, landing_date())
    pull = [LANDING_DATE, "id", "retrieved_utc"]
    latest = day_rows.groupBy(LANDING_DATE, "id").agg(F.max("retrieved_utc").alias("retrieved_utc"))
    narrow = (mentioned_tickers(P.self_posts(day_rows), watchlist, keys=[*pull, "created_utc"])
              .join(latest, pull).dropDuplicates([LANDING_DATE, "id", "stock"]))
    ranked = top_n_per_group(narrow, [LANDING_DATE, "stock"], F.col("created_utc"), limit)
    winners = small_side(store.materialize(ranked.select(*pull, "stock")))
    selected = P.drop_stickied(day_rows.join(winners, pull).dropDuplicates([*pull, "stock"]))
    saved = times.date_to_day_number(F.col(LANDING_DATE)) * F.lit(times.MICROS_PER_DAY)
    staged = M.staged_rows(selected, saved)
    return M.score_staged(staged, lexicon, lemmas, word_lists)


class MonitorStream:
    """The incremental monitor over a stream of landed post files.

    ``base`` holds ``landed/`` (raw rows by batch), ``history/`` (scored rows
    partitioned by ``load_date``) and ``_checkpoint/``.
    """

    def __init__(self, spark: SparkSession, base: str, watchlist: DataFrame, lexicon: DataFrame,
                 lemmas: DataFrame, word_lists: DataFrame, limit: int = 100):
        self.spark, self.base = spark, base.rstrip("/")
        self.watchlist, self.lexicon, self.lemmas, self.word_lists = watchlist, lexicon, lemmas, word_lists
        self.limit = check_limit(limit)

    @property
    def landed_path(self) -> str:
        return f"{self.base}/landed"

    @property
    def history_path(self) -> str:
        return f"{self.base}/history"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Record the batch, then rebuild each landing day it touched."""
        rows = batch.select(*names(POSTS)).withColumn(LANDING_DATE, landing_date())
        common.write_batch(rows, self.landed_path, batch_id, [LANDING_DATE])
        days = F.broadcast(rows.select(LANDING_DATE).distinct())  # one row per landing day in the batch
        landed = common.read_batches(self.spark, self.landed_path)
        touched = landed.join(days, LANDING_DATE, "left_semi")
        scored = monitor_days(touched, self.watchlist, self.lexicon, self.lemmas, self.word_lists, self.limit)
        out = scored.withColumn(LOAD_DATE, F.to_date("saved_dt_utc"))
        store.write_partitions(out, self.history_path, [LOAD_DATE],
                               days.select(F.col(LANDING_DATE).alias(LOAD_DATE)).where(F.col(LOAD_DATE).isNotNull()))

    def start(self, stream: DataFrame, available_now: bool = True, processing_time: str | None = None):
        return common.start(stream, self.handle, self.checkpoint, available_now, processing_time)

    def read_history(self) -> DataFrame:
        return (self.spark.read.schema(HISTORY).parquet(self.history_path).where("saved_dt_utc is not null")
                .select(*names(SCORED)))
