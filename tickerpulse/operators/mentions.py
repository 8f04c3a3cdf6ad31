"""Which watchlist tickers a post names, and how often.

Tokens of title and body are exploded into one narrow stream of ``(key, in_title,
token)`` rows, matched against the broadcast watchlist inside the same stage, and
only matches are shuffled for counting. Bodies never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import text as tx
from tickerpulse.functions import times
from tickerpulse.operators.dims import row_bound, small_side, watchlist_tickers
from tickerpulse.operators.posts import latest_post_versions, latest_pulls

MENTION_COLUMNS = ["stock", "title_mentions", "body_mentions"]


def _tagged_tokens(df: DataFrame, keys: list[str], title: str, body: str, case_sensitive: bool) -> DataFrame:
    title_toks = F.transform(tx.mention_tokens(F.col(title), case_sensitive),
                             lambda t: F.struct(t.alias("tok"), F.lit(1).alias("in_title")))
    body_toks = F.transform(tx.mention_tokens(F.col(body), case_sensitive),
                            lambda t: F.struct(t.alias("tok"), F.lit(0).alias("in_title")))
    empty = F.array().cast("array<struct<tok:string,in_title:int>>")
    all_toks = F.concat(F.coalesce(title_toks, empty), F.coalesce(body_toks, empty))
    return df.select(*keys, F.inline(all_toks))


def ticker_mentions(df: DataFrame, watchlist: DataFrame, keys: list[str] | None = None,
                    title: str = "title", body: str = "selftext",
                    case_sensitive: bool = False) -> DataFrame:
    """One row per (row key, distinct watchlist ticker) the row's title or body names.

    Tokens are maximal matches of letters/digits joined by single dots. By default the
    text is upper-cased and compared with the upper-cased ticker, so ``$zapp`` and
    ``ZAPP's`` both name ZAPP; with ``case_sensitive`` only the exact ticker counts.
    Returns ``keys + [stock, title_mentions, body_mentions]``.
    """
    keys = keys or ["id"]
    tickers = watchlist_tickers(watchlist)
    tickers = tickers.select("stock", (F.col("stock") if case_sensitive else F.upper("stock")).alias("tok"))
    toks = _tagged_tokens(df, keys, title, body, case_sensitive)
    matched = toks.join(small_side(tickers, row_bound(watchlist)), "tok")
    return (matched.groupBy(*keys, "stock")
            .agg(F.sum("in_title").cast("bigint").alias("title_mentions"),
                 F.sum(F.lit(1) - F.col("in_title")).cast("bigint").alias("body_mentions")))


def latest_mentions(posts: DataFrame, watchlist: DataFrame, keys: list[str] | None = None,
                    case_sensitive: bool = False) -> DataFrame:
    """:func:`ticker_mentions` of each post's current version, by ``id`` and ``keys``.

    Tickers are counted where the posts are read, for every pull, and only the counts are joined to the last pulls.
    """
    keys = ["id", *(keys or [])]
    # The row number keeps copies of a pull apart, until one of them is dropped.
    rows = posts.withColumn("row", F.monotonically_increasing_id())
    counts = ticker_mentions(rows, watchlist, ["row", "retrieved_utc", *keys], case_sensitive=case_sensitive)
    return (counts.join(latest_pulls(posts), ["id", "retrieved_utc"]).dropDuplicates(["id", "stock"])
            .select(*keys, *MENTION_COLUMNS))


def mentioned_tickers(df: DataFrame, watchlist: DataFrame, keys: list[str] | None = None,
                      title: str = "title", body: str = "selftext", case_sensitive: bool = False) -> DataFrame:
    """``keys + [stock]`` for every distinct watchlist ticker a row's title or body names.

    Each row's distinct tokens are exploded and matched against the broadcast
    watchlist in the same stage: no counting, so no shuffle. Matching is as in
    :func:`ticker_mentions`.
    """
    keys = keys or ["id"]
    tickers = watchlist_tickers(watchlist)
    tickers = tickers.select("stock", (F.col("stock") if case_sensitive else F.upper("stock")).alias("tok"))
    empty = F.array().cast("array<string>")
    toks = F.array_distinct(F.concat(F.coalesce(tx.mention_tokens(F.col(title), case_sensitive), empty),
                                     F.coalesce(tx.mention_tokens(F.col(body), case_sensitive), empty)))
    exploded = df.select(*keys, F.explode(toks).alias("tok"))
    return exploded.join(small_side(tickers, row_bound(watchlist)), "tok").select(*keys, "stock")


def mentions_of(df: DataFrame, ticker: str, keys: list[str] | None = None, title: str = "title",
                body: str = "selftext", case_sensitive: bool = False) -> DataFrame:
    """Rows of ``df`` that name one ticker, with ``title_mentions`` and ``body_mentions``.

    For a single ticker no join is needed: the counts are array filters in the row.
    """
    target = F.lit(ticker if case_sensitive else ticker.upper())

    def count(col: str):
        toks = F.coalesce(tx.mention_tokens(F.col(col), case_sensitive), F.array().cast("array<string>"))
        return F.size(F.filter(toks, lambda t: t == target)).cast("bigint")

    return (df.withColumn("title_mentions", count(title))
            .withColumn("body_mentions", count(body))
            .where((F.col("title_mentions") + F.col("body_mentions")) > 0))


#: A dollar sign and up to five letters A-Z, perhaps with a share class (``$TRX.B``), that no letter or digit follows.
CASHTAG = r"\$([A-Za-z]{1,5}(?:\.[A-Za-z])?)(?![\p{L}\p{Nd}])"


def unlisted_cashtags(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Cashtags in the current version of each post that are on no watchlist, with how many posts and authors use them.

    Tags are compared in upper case and read where the posts are; text isn't shuffled.
    """
    found = F.concat(*[F.coalesce(F.regexp_extract_all(c, F.lit(CASHTAG), F.lit(1)), F.array().cast("array<string>"))
                       for c in ("title", "selftext")])
    tags = F.array_distinct(F.transform(found, F.upper))
    latest = latest_post_versions(posts.select("id", "retrieved_utc", "created_utc", F.col("author.name").alias("author_name"),
                                               tags.alias("tags")))
    listed = watchlist_tickers(watchlist).select(F.upper("stock").alias("ticker")).distinct()
    day = F.to_date(times.epoch_to_timestamp(F.col("created_utc")))
    return (latest.select(F.explode("tags").alias("ticker"), "author_name", day.alias("day"))
            .join(small_side(listed, row_bound(watchlist)), "ticker", "left_anti")
            .groupBy("ticker").agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("author_name").alias("authors"),
                                   F.min("day").alias("first_date"), F.max("day").alias("last_date")))


def mention_spikes(daily: DataFrame, window: int = 28, factor: int = 3, least: int = 5) -> DataFrame:
    """Days on which a ticker has far more posts than in the ``window`` days before.

    ``daily`` has ``ticker``, ``post_date`` and ``posts``; a day without a row counts 0. A spike has ``least`` posts or
    more, and more than the mean plus ``factor`` standard deviations of the days before it. Both sides are compared
    as whole numbers, so equality is never a spike. The first ``window`` days of the table have no full baseline.
    """
    before = Window.partitionBy("ticker").orderBy("day").rangeBetween(-window, -1)
    rows = (daily.where("post_date is not null").withColumn("day", F.datediff("post_date", F.lit("1970-01-01").cast("date")))
            .withColumns({"total": F.coalesce(F.sum("posts").over(before), F.lit(0)),
                          "squares": F.coalesce(F.sum(F.col("posts") * F.col("posts")).over(before), F.lit(0))}))
    first = daily.agg(F.min("post_date")).scalar()

    def exact(x: Column) -> Column:
        return x.cast("decimal(18,0)")

    above = exact(window * F.col("posts") - F.col("total"))
    spread = exact(window * F.col("squares") - F.col("total") * F.col("total"))
    spikes = rows.where((F.col("posts") >= least) & (F.datediff("post_date", first) >= window) & (above > 0)
                        & (above * above > spread * exact(F.lit(factor * factor))))
    return spikes.select("ticker", "post_date", "posts", (F.col("total") / window).alias("base_mean"),
                         (F.sqrt(spread.cast("double")) / window).alias("base_sd"))
