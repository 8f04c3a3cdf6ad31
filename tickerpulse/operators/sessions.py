"""Sentiment and prices by trading session, without looking ahead.

A post counts in the first session that closes once it has landed, so what a session's row says about posts was known
at its close. The trading calendar has a row per trading day, whatever the number of posts, and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import times
from tickerpulse.operators import posts as P
from tickerpulse.operators.dims import row_bound, small_side
from tickerpulse.operators.mentions import mentioned_tickers
from tickerpulse.operators.rollup import exact_mean
from tickerpulse.operators.sentiment import add_scores, lexicon_build


def _utc_day(instant: Column | str) -> Column:
    return times.day_number(times.instant_micros(F.col(instant) if isinstance(instant, str) else instant))


def numbered_days(trading_days: DataFrame) -> DataFrame:
    """``trade_date`` with its ``number`` in order, from 0, and the ``next_date``."""
    order = Window.orderBy("trade_date")
    return (trading_days.select("trade_date").where("trade_date is not null").distinct()
            .select("trade_date", (F.row_number().over(order) - 1).alias("number"), F.lead("trade_date").over(order).alias("next_date")))


def next_session(rows: DataFrame, trading_days: DataFrame, instant: str) -> DataFrame:
    """Add ``trade_date``, the first session that closes at or after ``instant``; rows without one drop out.

    Each session is listed for all UTC days between the close before it and its own, so the search is an
    equi-join on the day. Of sessions that close together, the earliest date counts.
    """
    order = Window.orderBy("closes_utc")
    closes = (trading_days.where("closes_utc is not null").groupBy("closes_utc").agg(F.min("trade_date").alias("trade_date"))
              .withColumn("opens", F.lag("closes_utc").over(order)))
    first = closes.agg(F.min(_utc_day("closes_utc"))).scalar()
    last_day = _utc_day("closes_utc")
    listed = closes.select("trade_date", "closes_utc", "opens", F.explode(F.sequence(
        F.coalesce(_utc_day("opens"), last_day), last_day)).alias("session_day"))
    # Everything before the first close belongs to the first session.
    keyed = rows.withColumn("session_day", F.greatest(_utc_day(instant), first))
    inside = (F.col(instant) <= F.col("closes_utc")) & (F.col("opens").isNull() | (F.col(instant) > F.col("opens")))
    return keyed.join(small_side(listed), "session_day").where(inside).select(*rows.columns, "trade_date")


def session_posts(posts: DataFrame, watchlist: DataFrame, lexicon: DataFrame, word_lists: DataFrame,
                  trading_days: DataFrame) -> DataFrame:
    """Each post that counts in a session: ``id, ticker, trade_date, title, author_name, compound``.

    A post counts as it first landed, if that row is a text post and not pinned, once for every watchlist ticker it
    mentions.
    """
    first = posts.groupBy("id").agg(F.min("retrieved_utc").alias("retrieved_utc"))
    fresh = P.drop_stickied(P.self_posts(posts)).withColumn("author_name", F.col("author.name"))
    named = (mentioned_tickers(fresh, watchlist, keys=["id", "retrieved_utc", "title", "author_name"])
             .join(first, ["id", "retrieved_utc"]).dropDuplicates(["id", "stock"]))
    placed = next_session(named, trading_days, "retrieved_utc")
    scored = add_scores(placed, lexicon_build(lexicon), word_lists, "title")
    return scored.select("id", F.col("stock").alias("ticker"), "trade_date", "title", "author_name", "compound")


def next_returns(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """``ticker, trade_date, next_ret``: the return of each bar up to the next trading day's close.

    Null without a bar on that day, or where the close is 0. Bars outside the calendar are left out.
    """
    days = small_side(numbered_days(trading_days).select("trade_date", "next_date"), row_bound(trading_days))
    bars = prices.select("ticker", "trade_date", "adj_close").join(days, "trade_date")
    later = prices.select("ticker", F.col("trade_date").alias("next_date"), F.col("adj_close").alias("next_close"))
    return (bars.join(later, ["ticker", "next_date"], "left")
            .select("ticker", "trade_date", (F.try_divide("next_close", "adj_close") - 1).alias("next_ret")))


def session_sentiment(counted: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per ticker and session with posts: their number, mean title score, and the return that followed.

    ``counted`` comes from :func:`session_posts` and ``returns`` from :func:`next_returns`.
    """
    return (counted.groupBy("ticker", "trade_date")
            .agg(F.count(F.lit(1)).alias("posts"), exact_mean(F.col("compound")).alias("compound"))
            .join(returns, ["ticker", "trade_date"], "left")
            .select("ticker", "trade_date", "posts", "compound", "next_ret"))


def lead_lag(sessions: DataFrame, prices: DataFrame, trading_days: DataFrame, most: int = 5) -> DataFrame:
    """Correlation of each ticker's session sentiment with its daily returns up to ``most`` sessions before and after.

    At lag 1, sentiment is paired with the next session's return. Every ticker has a row for each lag; ``corr`` is null
    with fewer than 3 pairs, or where all values on one side are equal.
    """
    days = small_side(numbered_days(trading_days).select("trade_date", "number"), row_bound(trading_days))
    bars = prices.select("ticker", "trade_date", "adj_close").join(days, "trade_date")
    before = bars.select("ticker", (F.col("number") + 1).alias("number"), F.col("adj_close").alias("close_before"))
    returns = (bars.join(before, ["ticker", "number"])
               .select("ticker", F.col("number").alias("at"), (F.try_divide("adj_close", "close_before") - 1).alias("ret")))
    lags = F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("lag")
    pairs = (sessions.join(days, "trade_date").select("ticker", "compound", "number", lags)
             .withColumn("at", F.col("number") + F.col("lag")).join(returns, ["ticker", "at"], "left"))
    paired = F.when(F.col("ret").isNotNull(), F.col("compound"))
    varied = (F.min(paired) < F.max(paired)) & (F.min("ret") < F.max("ret"))
    return (pairs.groupBy("ticker", "lag").agg(
        F.count("ret").alias("n"), F.when(varied & (F.count("ret") >= 3), F.corr(paired, F.col("ret"))).alias("corr")))


def backtest(sessions: DataFrame, returns: DataFrame, trading_days: DataFrame, held: int = 5) -> DataFrame:
    """Hold the ``held`` tickers with the best session sentiment from each close to the next, beside the whole market.

    One row per trading day from the first to the last session with posts. Tickers need a bar on the day; equal
    sentiment goes by ticker. ``value`` and ``market_value`` grow from 1, and ``drawdown`` is how far ``value`` lies
    below its highest point so far. A missing return counts as 0.
    """
    best = Window.partitionBy("trade_date").orderBy(F.col("compound").desc(), "ticker")
    gain = F.coalesce("next_ret", F.lit(0.0))
    bought = (sessions.select("ticker", "trade_date", "compound").join(returns, ["ticker", "trade_date"])
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= held)
              .groupBy("trade_date").agg(F.count(F.lit(1)).cast("int").alias("n_held"), F.avg(gain).alias("ret")))
    market = returns.groupBy("trade_date").agg(F.avg(gain).alias("market_ret"))
    days = numbered_days(trading_days).select("trade_date").where(F.col("trade_date").between(
        sessions.agg(F.min("trade_date")).scalar(), sessions.agg(F.max("trade_date")).scalar()))
    table = (days.join(bought, "trade_date", "left").join(market, "trade_date", "left")
             .fillna(0, ["n_held", "ret", "market_ret"]))
    # One row per trading day, so a single window over all of them is small.
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = table.withColumns({"value": F.product(1 + F.col("ret")).over(so_far),
                                "market_value": F.product(1 + F.col("market_ret")).over(so_far)})
    peak = F.greatest(F.lit(1.0), F.max("value").over(so_far))
    return valued.select("trade_date", "n_held", "ret", "market_ret", "value", "market_value",
                         (F.col("value") / peak - 1).alias("drawdown"))


def price_gaps(prices: DataFrame, trading_days: DataFrame, end=None) -> DataFrame:
    """Every run of trading days without a bar, for each ticker from after its first bar to ``end``.

    ``end`` defaults to the calendar's last day. ``is_open`` marks runs that reach it: those prices are out of date,
    the others have a hole.
    """
    if end is not None:
        trading_days = trading_days.where(F.col("trade_date") <= F.lit(end).cast("date"))
    days = numbered_days(trading_days)
    dates = days.agg(F.array_sort(F.collect_list("trade_date"))).scalar()
    # Each calendar day has the number of the last trading day up to it; a first bar may lie on any day.
    every_day = days.select("number", F.explode(F.sequence(
        "trade_date", F.coalesce(F.date_sub("next_date", 1), "trade_date"))).alias("first"))
    first = (prices.groupBy("ticker").agg(F.min("trade_date").alias("first")).where(F.col("first") <= F.get(dates, F.size(dates) - 1))
             .join(small_side(every_day), "first", "left").select("ticker", F.coalesce("number", F.lit(-1)).alias("number")))
    held = prices.join(small_side(days, row_bound(trading_days)), "trade_date").select("ticker", "number")
    order = Window.partitionBy("ticker").orderBy("number")
    runs = (held.unionByName(first).distinct().withColumn("next", F.coalesce(F.lead("number").over(order), F.size(dates)))
            .withColumn("missing_days", (F.col("next") - F.col("number") - 1).cast("long")).where("missing_days > 0"))
    return runs.select("ticker", F.get(dates, F.col("number") + 1).alias("first_missing"),
                       F.get(dates, F.col("next") - 1).alias("last_missing"), "missing_days",
                       (F.col("next") == F.size(dates)).alias("is_open"))
