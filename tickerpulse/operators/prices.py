"""Daily price bars: parse landed payload rows, pick histories, merge, derive.

Bars arrive as decimal text. Parsing uses ANSI casts, so text that is not a number
fails the job; the quality check in :mod:`tickerpulse.operators.quality` reports such
rows instead, for use before a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.operators.dims import row_bound, small_side, watchlist_tickers
from tickerpulse.schemas import PRICES, names

PARSED_COLUMNS = ["payload_id", "fetched_utc", *names(PRICES)]
UPSERT_COLUMNS = [*names(PRICES), "fetched_utc", "payload_id"]


#: Decimal text, with an exponent or without; not the other spellings that casts accept, such as ``NaN``.
NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(text: Column) -> Column:
    """Decimal text to a double; text that is not a number fails the job.

    The failure is explicit, so it holds even where ANSI casts are disabled.
    """
    value = F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double"))
    return (F.when(text.isNull() | value.isNotNull(), value)
            .otherwise(F.raise_error(F.concat(F.lit("not a number: "), text))).cast("double"))


def parse_bars(bars: DataFrame) -> DataFrame:
    """Typed bars, one per distinct landed row (exact copies once).

    ``volume`` is read as a number and then cast to BIGINT, so ``3000000000.0`` gives
    3000000000.
    """
    distinct = bars.dropDuplicates(["payload_id", "bar_date"])
    return distinct.select(
        "payload_id", "fetched_utc",
        F.to_date(F.col("bar_date"), "yyyy-MM-dd").alias("trade_date"),
        parse_number(F.col("open")).alias("open"),
        parse_number(F.col("high")).alias("high"),
        parse_number(F.col("low")).alias("low"),
        parse_number(F.col("close")).alias("close"),
        parse_number(F.col("adjusted_close")).alias("adj_close"),
        parse_number(F.col("volume")).cast("bigint").alias("volume"),
        parse_number(F.col("dividend_amount")).alias("divident_amt"),
        parse_number(F.col("split_coefficient")).alias("split_coef"),
        F.col("symbol").alias("ticker"),
    )


def watchlist_bars(parsed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Parsed bars of watchlist tickers only (exact symbol match), every payload kept."""
    tickers = small_side(watchlist_tickers(watchlist).withColumnRenamed("stock", "ticker"), row_bound(watchlist))
    return parsed.join(tickers, "ticker", "left_semi").select(*PARSED_COLUMNS)


def tickers_without_prices(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Distinct watchlist tickers that equal no landed symbol."""
    symbols = bars.select(F.col("symbol").alias("ticker")).distinct()
    return (watchlist_tickers(watchlist).withColumnRenamed("stock", "ticker")
            .join(symbols, "ticker", "left_anti"))


def latest_payloads(bars: DataFrame) -> DataFrame:
    """The latest payload per symbol: greatest ``fetched_utc``, then ``payload_id``.

    Aggregates one row per payload first, so the per-symbol choice moves only one
    narrow row per payload.
    """
    payloads = bars.groupBy("symbol", "payload_id").agg(F.max("fetched_utc").alias("fetched_utc"))
    return (payloads.groupBy("symbol")
            .agg(F.max_by(F.col("payload_id"), F.struct("fetched_utc", "payload_id")).alias("payload_id")))


def refresh_prices(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each watchlist ticker's full history from its latest payload (prices layout).

    Tickers without any payload get no rows; bars are kept as landed.
    """
    tickers = small_side(watchlist_tickers(watchlist).withColumnRenamed("stock", "symbol"), row_bound(watchlist))
    listed = bars.join(tickers, "symbol", "left_semi")
    chosen = latest_payloads(listed)
    # one row per ticker, bounded by the watchlist size
    picked = listed.join(F.broadcast(chosen), ["symbol", "payload_id"], "left_semi")
    return parse_bars(picked).select(*names(PRICES))


def price_coverage(prices: DataFrame) -> DataFrame:
    """Rows, first and last trading date (yyyy-MM-dd) per ticker of a price table."""
    return (prices.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.date_format(F.min("trade_date"), "yyyy-MM-dd").alias("start_date"),
                 F.date_format(F.max("trade_date"), "yyyy-MM-dd").alias("end_date")))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Adjusted close-to-close return per ticker and trading day after its first.

    ``ret`` is null when the previous adjusted close is 0.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date")
    prev = prices.select("ticker", "trade_date", "adj_close",
                         F.lag("trade_date").over(w).alias("prev_date"),
                         F.lag("adj_close").over(w).alias("prev_close"))
    return (prev.where(F.col("prev_date").isNotNull())
            .select("ticker", "trade_date", "prev_date",
                    (F.try_divide(F.col("adj_close"), F.col("prev_close")) - 1).alias("ret")))


def upsert_prices(parsed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge bars into one history per (ticker, trade_date): the latest fetch wins.

    Order of precedence is ``fetched_utc``, then ``payload_id``. The merge is a
    grouped ``max_by``, so it is commutative, associative and idempotent: merging
    payloads in any order or batches, or one payload twice, gives the same table.
    ``existing`` is a previous merged table in the same layout.
    """
    rows = parsed.select(*UPSERT_COLUMNS)
    if existing is not None:
        rows = rows.unionByName(existing.select(*UPSERT_COLUMNS))
    value_cols = [c for c in UPSERT_COLUMNS if c not in ("ticker", "trade_date")]
    merged = (rows.groupBy("ticker", "trade_date")
              .agg(F.max_by(F.struct(*value_cols), F.struct("fetched_utc", "payload_id")).alias("v")))
    return merged.select(*[F.col(c) if c in ("ticker", "trade_date") else F.col("v")[c].alias(c)
                           for c in UPSERT_COLUMNS])


def corporate_actions(merged: DataFrame) -> DataFrame:
    """Splits and dividends from the merged history."""
    return (merged.where((F.col("split_coef") != 1) | (F.col("divident_amt") > 0))
            .select("ticker", "trade_date", "split_coef", "divident_amt"))


def stale_tickers(bars: DataFrame, watchlist: DataFrame, as_of_date, max_age: int = 7) -> DataFrame:
    """Watchlist tickers whose newest landed bar is missing or older than ``max_age`` days."""
    last = (bars.groupBy(F.col("symbol").alias("ticker"))
            .agg(F.max(F.to_date("bar_date", "yyyy-MM-dd")).alias("last_date")))
    tickers = watchlist_tickers(watchlist).withColumnRenamed("stock", "ticker")
    asof = as_of_date if isinstance(as_of_date, Column) else F.lit(as_of_date).cast("date")
    joined = tickers.join(last, "ticker", "left").withColumn("age_days", F.datediff(asof, F.col("last_date")))
    return (joined.where(F.col("last_date").isNull() | (F.col("age_days") > F.lit(max_age)))
            .select("ticker", "last_date", F.col("age_days").cast("int").alias("age_days")))


def sentiment_with_prices(daily: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily sentiment beside that day's adjusted close and the next trading day's return."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    nxt = prices.select("ticker", "trade_date", "adj_close",
                        (F.try_divide(F.lead("adj_close").over(w), F.col("adj_close")) - 1).alias("next_ret"))
    return (daily.select("ticker", F.col("post_date").alias("trade_date"), "posts", "compound")
            .join(nxt, ["ticker", "trade_date"])
            .select("ticker", "trade_date", "posts", "compound", "adj_close", "next_ret"))
