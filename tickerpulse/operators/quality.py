"""Run-time checks and landing reports: shapes, counts, copies, lateness, bad rows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions import times
from tickerpulse.operators.dims import watchlist_tickers
from tickerpulse.operators.prices import NUMBER_TEXT

log = logging.getLogger(__name__)

INT_MIN, INT_MAX = -2_147_483_648, 2_147_483_647


class QualityCheckFailed(RuntimeError):
    """Raised by :func:`check_not_empty` with ``on_failure='raise'``."""


def shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, ``n_cols`` and ``passed`` (at least one row)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols"), (F.col("n_rows") > 0).alias("passed"))


def check_not_empty(df: DataFrame, name: str = "table", on_failure: str = "log") -> DataFrame:
    """Run the non-empty check now and return its one-row report.

    With ``log`` a failure is logged and the run goes on; with ``raise`` it raises
    :class:`QualityCheckFailed`.
    """
    if on_failure not in ("log", "raise"):
        raise ValueError("on_failure must be 'log' or 'raise'")
    n_rows = shape(df).first()["n_rows"]
    return report_shape(df.sparkSession, n_rows, len(df.columns), name, on_failure)


def report_shape(spark, n_rows: int, n_cols: int, name: str, on_failure: str = "log") -> DataFrame:
    """Log (or raise on) a table shape already known, e.g. observed during its write."""
    passed = n_rows > 0
    if passed:
        log.info("quality check passed: %s has %d rows and %d columns", name, n_rows, n_cols)
    else:
        log.error("quality check failed: %s returned no rows", name)
        if on_failure == "raise":
            raise QualityCheckFailed(f"quality check failed: {name} returned no rows")
    return spark.createDataFrame([(n_rows, n_cols, passed)], "n_rows BIGINT, n_cols INT, passed BOOLEAN")


def ingest_counts(staged: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Staged rows per distinct watchlist ticker (zeros included) and a null-ticker total."""
    tickers = watchlist_tickers(watchlist)
    per = staged.groupBy("stock").agg(F.count(F.lit(1)).alias("n"))
    rows = tickers.join(per, "stock", "left").select(F.col("stock").alias("ticker"),
                                                     F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"))
    total = staged.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.lit(None).cast("string").alias("ticker"), "n_rows")
    return rows.unionByName(total)


def duplicate_pull_report(posts: DataFrame) -> DataFrame:
    """Per post id: rows, exact copies, distinct pulls, first/last pull, ups then, changes.

    Exact copies are rows equal in every column; ``changed`` compares title, body,
    author and the pinned flag across pulls, with null equal to null. Each row is
    reduced to SHA-256 digests of its content before any shuffle, so only narrow rows
    move.
    """
    row_digest = F.sha2(F.to_json(F.struct(*[
        F.unix_micros(c).alias(c) if c == "retrieved_utc" else F.col(c) for c in posts.columns]), {"ignoreNullFields": "false"}), 256)
    fingerprint = F.sha2(F.to_json(F.struct("title", "selftext", "author", "stickied"),
                                   {"ignoreNullFields": "false"}), 256)
    narrow = posts.select("id", "retrieved_utc", "ups", row_digest.alias("_row"), fingerprint.alias("_fp"))
    per_id = narrow.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("_row").alias("n_distinct"),
        F.count_distinct("retrieved_utc").alias("n_pulls"),
        F.min("retrieved_utc").alias("first_retrieved"),
        F.max("retrieved_utc").alias("last_retrieved"),
        F.min_by("ups", "retrieved_utc").alias("ups_first"),
        F.max_by("ups", "retrieved_utc").alias("ups_last"),
        F.count_distinct("_fp").alias("n_versions"))
    return per_id.select("id", "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_copies"), "n_pulls",
                         "first_retrieved", "last_retrieved", "ups_first", "ups_last",
                         (F.col("n_versions") > 1).alias("changed"))


def late_landing_report(posts: DataFrame, min_days: float = 30) -> DataFrame:
    """Posts whose first pull landed at least ``min_days`` after creation."""
    per_id = posts.groupBy("id").agg(F.min("retrieved_utc").alias("first_retrieved"),
                                     F.min("created_utc").alias("created"))
    lag_s = (times.instant_micros(F.col("first_retrieved")).cast("double") / F.lit(1e6)) - F.col("created")
    return (per_id.withColumn("_lag", lag_s)
            .where(F.col("_lag") >= F.lit(float(min_days) * 86_400.0))
            .select("id", times.epoch_to_timestamp(F.col("created")).alias("created_ts"), "first_retrieved",
                    (F.col("_lag") / F.lit(86_400.0)).alias("lag_days")))


def posts_failure_reason(df: DataFrame) -> Column:
    """The first staging rule a landed posts row fails, or null."""
    missing = F.lit(False)
    for c in ("id", "created_utc", "title", "ups", "downs", "num_comments", "retrieved_utc"):
        missing = missing | F.col(c).isNull()
    created = F.col("created_utc")
    bad_time = (F.isnan(created) | (F.abs(created) == F.lit(float("inf")))
                | (created > times.instant_micros(F.col("retrieved_utc")).cast("double") / F.lit(1e6)))
    too_large = F.lit(False)
    for c in ("ups", "downs", "num_comments"):
        too_large = too_large | ~F.col(c).between(INT_MIN, INT_MAX)
    return (F.when(missing, F.lit("missing_field")).when(bad_time, F.lit("bad_time"))
            .when(too_large, F.lit("count_too_large")))


def split_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantined)``: rows that pass unchanged, and failing rows with a reason."""
    tagged = posts.withColumn("_reason", posts_failure_reason(posts))
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select("id", "retrieved_utc", F.col("_reason").alias("reason"))
    return good, bad


def bar_failure_reason() -> Column:
    """The first rule a landed price bar fails, or null."""
    d = F.try_to_date(F.col("bar_date"), "yyyy-MM-dd")
    valid_date = d.isNotNull() & F.col("bar_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
    weekend = F.dayofweek(d).isin(1, 7)
    num = {c: F.trim(F.col(c)).try_cast("double") for c in
           ("open", "high", "low", "close", "adjusted_close", "volume", "dividend_amount", "split_coefficient")}
    bad_number = F.lit(False)
    for c in num:
        bad_number = bad_number | ~F.col(c).rlike(NUMBER_TEXT) | num[c].isNull()
    non_pos = F.lit(False)
    for c in ("open", "high", "low", "close", "adjusted_close"):
        non_pos = non_pos | (num[c] <= 0)
    outside = ((num["open"] < num["low"]) | (num["open"] > num["high"])
               | (num["close"] < num["low"]) | (num["close"] > num["high"]))
    return (F.when(~valid_date | weekend, F.lit("bad_date"))
            .when(bad_number, F.lit("bad_number"))
            .when(non_pos, F.lit("non_positive_price"))
            .when(num["high"] < num["low"], F.lit("high_below_low"))
            .when(outside, F.lit("outside_range"))
            .when(num["volume"] < 0, F.lit("negative_volume")))


def price_bar_quality(bars: DataFrame) -> DataFrame:
    """Distinct landed bars that fail a rule, with the first failing rule."""
    distinct = bars.dropDuplicates(["payload_id", "bar_date"])
    return (distinct.withColumn("reason", bar_failure_reason()).where(F.col("reason").isNotNull())
            .select("payload_id", "bar_date", "symbol", "reason"))
