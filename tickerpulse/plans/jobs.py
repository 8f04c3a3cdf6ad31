"""End-to-end jobs that write: staging, history, rollups, prices and quarantines.

A :class:`Warehouse` names where each table lives under one base folder:

- ``staging`` (catalog table, replaced or emptied per run),
- ``history`` (Parquet partitioned by ``load_date``, the calendar date of
  ``saved_dt_utc``; readers drop that column),
- ``daily_sentiment`` and ``prices`` (catalog tables, replaced by version switch),
- ``quarantine/<name>`` (rows a check rejected, with their reason).

Every job returns the DataFrame of what it wrote, from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions import times
from tickerpulse.operators import posts as P
from tickerpulse.operators import prices as PR
from tickerpulse.operators import quality as Q
from tickerpulse.operators import rollup as R
from tickerpulse.operators.dims import small_side
from tickerpulse.operators.requests import validate_requests, VALIDATION_COLUMNS
from tickerpulse.plans import monitor as M
from tickerpulse.plans import ondemand as OD
from tickerpulse.schemas import DAILY_SENTIMENT, HISTORY, PRICES, SCORED, STAGED, names
from tickerpulse.sources import store

log = logging.getLogger(__name__)

LOAD_DATE = "load_date"


class Warehouse:
    """Locations of the job tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        self.tables = store.TableStore(spark, f"{self.base}/tables")

    @property
    def history_path(self) -> str:
        return f"{self.base}/history"

    def quarantine_path(self, name: str) -> str:
        return f"{self.base}/quarantine/{name}"

    def read_history(self) -> DataFrame:
        """The scored history without its partition column."""
        return (self.spark.read.schema(HISTORY).parquet(self.history_path).where("saved_dt_utc is not null")
                .select(*names(SCORED)))

    def read_quarantine(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path(name))


def _with_load_date(scored: DataFrame) -> DataFrame:
    return scored.withColumn(LOAD_DATE, F.to_date("saved_dt_utc"))


def append_history(wh: Warehouse, scored: DataFrame, replace_days: bool = False,
                   days: DataFrame | None = None) -> None:
    """Add scored rows to the history, partitioned by load date.

    With ``replace_days`` the load dates present in ``scored`` are replaced instead, so
    re-running a day does not add its rows twice. ``days`` (``load_date``) lists the days
    ``scored`` covers; those without rows are emptied.
    """
    rows = _with_load_date(scored.select(*names(SCORED)))
    if replace_days:
        store.write_partitions(rows, wh.history_path, [LOAD_DATE], days)
    else:
        store.write(rows, wh.history_path, "append", [LOAD_DATE])


def append_answers(wh: Warehouse, winners: DataFrame, scored: DataFrame) -> None:
    """Add the results of many requests to the history; see :func:`tickerpulse.plans.ondemand.answered_versions`.

    Each load date receives a post version once, with the times of the requests that found it, and makes their rows as
    it writes them.
    """
    clock = F.col("as_of_us")
    found = (winners.select(F.col("id").alias("post_id"), "r_us", "stock", "as_of_us",
                            F.to_date(times.micros_to_ntz(clock)).alias(LOAD_DATE))
             .groupBy("post_id", "r_us", "stock", LOAD_DATE).agg(F.collect_list("as_of_us").alias("clocks")))
    dated = store.clustered(found.join(scored.drop("saved_dt_utc"), ["post_id", "r_us", "stock"]), [LOAD_DATE])
    rows = dated.withColumn("as_of_us", F.explode("clocks")).withColumn("saved_dt_utc", times.micros_to_ntz(clock))
    rows.select(*names(SCORED), LOAD_DATE).write.mode("append").partitionBy(LOAD_DATE).parquet(wh.history_path)


def stage_and_score(wh: Warehouse, staged: DataFrame, lexicon: DataFrame, lemmas: DataFrame,
                    word_lists: DataFrame, on_failure: str = "log", replace_days: bool = False) -> DataFrame:
    """Replace the staging table, check it, score it from storage and append to history.

    Returns this run's scored rows.

    The non-empty check reads the row count observed while staging was written.
    """
    seen = Observation("staging")
    wh.tables.replace("staging", staged.select(*names(STAGED)), seen)
    staging = wh.tables.read("staging")
    Q.report_shape(wh.spark, seen.get["n_rows"], len(staging.columns), "staging", on_failure)
    scored = store.materialize(M.score_staged(staging, lexicon, lemmas, word_lists))
    append_history(wh, scored, replace_days)
    return scored


def run_ticker_sentiment(wh: Warehouse, posts: DataFrame, lexicon: DataFrame, lemmas: DataFrame,
                         word_lists: DataFrame, ticker: str, limit: int, sort_method: str = "new",
                         time_range: str = "all", as_of=None) -> DataFrame:
    """The on-demand job: validate, stage (replacing staging), check, score, append."""
    req = OD.request_frame(wh.spark, ticker, limit, sort_method, time_range, as_of, posts)
    results = OD.search_requests(posts, req, [ticker])
    staged = M.staged_rows(P.drop_stickied(results), F.col("as_of_us"))
    return stage_and_score(wh, staged, lexicon, lemmas, word_lists)


def run_watchlist_monitor(wh: Warehouse, posts: DataFrame, watchlist: DataFrame, lexicon: DataFrame,
                          lemmas: DataFrame, word_lists: DataFrame, as_of=None, limit: int = 100) -> DataFrame:
    """The daily monitor job: empty staging, stage the run, check, score, append."""
    staged = M.staged_posts(posts, watchlist, as_of, limit).select(*names(STAGED))
    wh.tables.truncate("staging", staged)
    return stage_and_score(wh, staged, lexicon, lemmas, word_lists)


def run_backfill(wh: Warehouse, posts: DataFrame, watchlist: DataFrame, lexicon: DataFrame,
                 lemmas: DataFrame, word_lists: DataFrame, limit: int = 100) -> DataFrame:
    """Write the replayed history, replacing the partitions of the days it covers."""
    landed = F.to_date(times.instant_to_utc_ntz(F.col("retrieved_utc")))
    days = posts.select(F.date_add(landed, 1).alias(LOAD_DATE)).where(F.col(LOAD_DATE).isNotNull())
    append_history(wh, M.monitor_backfill(posts, watchlist, lexicon, lemmas, word_lists, limit), True, days)
    return wh.read_history()


def days_holding(history: DataFrame, gone: DataFrame) -> DataFrame:
    """Load dates of ``history`` with text or author names that ``gone`` marks (``no_text``, ``no_author``) by post."""
    held = history.select("post_id", LOAD_DATE, F.coalesce("text", "text_cleaned").isNotNull().alias("text_held"),
                          F.col("author_name").isNotNull().alias("author_held")).join(gone, "post_id")
    return held.where("no_text and text_held or no_author and author_held").select(LOAD_DATE).distinct()


def purge_deleted(wh: Warehouse, posts: DataFrame) -> DataFrame:
    """Remove what was deleted at the source from the stored history, and return the history.

    Where a post's newest landed row has the body ``[deleted]`` or ``[removed]``, its text goes from all its loads; where
    that row has no author name, the name goes. Titles, counts and scores stay, so rollups don't change. Only load dates
    that still hold such text or names are written again, in place of their old files. Doing it twice changes nothing.
    """
    gone = P.latest_post_versions(posts.select(
        "id", "retrieved_utc", F.coalesce(F.col("selftext").isin("[deleted]", "[removed]"), F.lit(False)).alias("no_text"),
        F.col("author.name").isNull().alias("no_author"))).where("no_text or no_author")
    gone = small_side(store.materialize(gone.select(F.col("id").alias("post_id"), "no_text", "no_author")))
    history = wh.read_history().withColumn(LOAD_DATE, F.to_date("saved_dt_utc"))
    days = F.broadcast(days_holding(history, gone))  # one row for each day of the calendar at most
    emptied = {"text": "no_text", "text_cleaned": "no_text", "author_name": "no_author"}
    purged = history.join(days, LOAD_DATE, "left_semi").join(gone, "post_id", "left").select(*[
        F.when(~F.coalesce(emptied[c], F.lit(False)), F.col(c)).alias(c) if c in emptied else F.col(c) for c in names(SCORED)])
    append_history(wh, store.materialize(purged), replace_days=True)
    return wh.read_history()


def refresh_daily_sentiment(wh: Warehouse, history: DataFrame, dedupe: bool = False) -> DataFrame:
    """Rebuild the daily sentiment table from the history and swap it in whole.

    Columns are in table order; the returned rows are sorted by ticker, then date.
    """
    daily = R.daily_sentiment(history, dedupe).select(*names(DAILY_SENTIMENT))
    wh.tables.replace("daily_sentiment", R.ordered(daily))
    return R.ordered(wh.tables.read("daily_sentiment"))


def refresh_prices(wh: Warehouse, bars: DataFrame, watchlist: DataFrame, on_failure: str = "log") -> DataFrame:
    """Reload each watchlist ticker's history from its latest payload and swap it in.

    Logs tickers without prices (they are skipped), the coverage of each loaded ticker,
    and the non-empty check of the table just written.
    """
    missing = [r["ticker"] for r in PR.tickers_without_prices(watchlist, bars).collect()]
    if missing:
        log.warning("no price data for %d watchlist tickers, skipped: %s", len(missing), ", ".join(sorted(missing)))
    prices = PR.refresh_prices(bars, watchlist).select(*names(PRICES))
    wh.tables.replace("prices", prices)
    written = wh.tables.read("prices")
    for r in PR.price_coverage(written).collect():
        log.info("loaded %s: %d rows from %s to %s", r["ticker"], r["n_rows"], r["start_date"], r["end_date"])
    Q.check_not_empty(written, "prices", on_failure)
    return written


def merge_prices(wh: Warehouse, bars: DataFrame) -> DataFrame:
    """Merge landed payloads into the merged price table by (ticker, trade_date).

    The merge reads the current version and writes a new one, so re-running with the
    same payloads leaves the same table.
    """
    existing = wh.tables.read("prices_merged") if wh.tables.exists("prices_merged") else None
    merged = PR.upsert_prices(PR.parse_bars(bars), existing)
    wh.tables.replace("prices_merged", merged)
    return wh.tables.read("prices_merged")


def validate_landed_posts(wh: Warehouse, posts: DataFrame) -> DataFrame:
    """Quarantine landed rows the staging step cannot take; return the rows that pass."""
    good, bad = Q.split_posts(posts)
    store.write(bad, wh.quarantine_path("posts"), "append")
    return good


def quarantine_price_bars(wh: Warehouse, bars: DataFrame) -> DataFrame:
    """Write bars failing validation to the price quarantine; return them."""
    store.write(Q.price_bar_quality(bars), wh.quarantine_path("price_bars"), "append")
    return wh.read_quarantine("price_bars")


def validate_and_quarantine_requests(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Validate every trigger; write invalid ones with their reason to quarantine."""
    validated = store.materialize(validate_requests(requests))
    store.write(validated.where(~F.col("valid")).select(*VALIDATION_COLUMNS), wh.quarantine_path("requests"),
                "append")
    return validated


def run_request_batch(wh: Warehouse, posts: DataFrame, requests: DataFrame, lexicon: DataFrame,
                      lemmas: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Answer every valid trigger as of its request time and append to the history.

    Returns this batch's scored rows, each with the ``run_id`` of its trigger.
    """
    validated = validate_and_quarantine_requests(wh, requests)
    winners, scored = OD.answered_versions(posts, validated, lexicon, lemmas, word_lists)
    scored = store.materialize(scored)
    append_answers(wh, winners, scored)
    return OD.answers(winners, scored)
