"""Named queries: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the landed tables (``posts``, ``price_bars``,
``run_requests``, ``watchlist``, ``lexicon``, ``lemmas``, ``word_lists``) as Parquet.
Parameters that a scheduled run would pass take documented defaults here; run clocks
default to the latest daily run the data supports (the end of its last landing day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions import text as tx
from tickerpulse.functions import times
from tickerpulse.operators import forecast as FC
from tickerpulse.operators import posts as P
from tickerpulse.operators import prices as PR
from tickerpulse.operators import quality as Q
from tickerpulse.operators import rollup as R
from tickerpulse.operators import sessions as S
from tickerpulse.operators import sketches as SK
from tickerpulse.operators.mentions import latest_mentions, mention_spikes, mentioned_tickers, unlisted_cashtags
from tickerpulse.operators.requests import VALIDATION_COLUMNS, run_id_times
from tickerpulse.operators.search import sort_key, top_n, top_n_per_group
from tickerpulse.operators.sentiment import lexicon_build, score_texts
from tickerpulse.operators.tagger import contextual_terms, learn_tags
from tickerpulse.operators.tokens import add_terms, filter_tokens, lemmatize, normalize_columns, tokenize
from tickerpulse.plans import catch_up as CU
from tickerpulse.plans import jobs as J
from tickerpulse.plans import monitor as M
from tickerpulse.plans import ondemand as OD
from tickerpulse.sources import store
from tickerpulse.sources.store import workspace
from tickerpulse.sources.tables import read_table

DEFAULT_TICKER = "ZAPP"
DEFAULT_LIMIT = 100


class Tables:
    """Lazy access to the landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]


# ---- posts: selection and staging --------------------------------------------------

def q_latest_post_versions(spark, root):
    """Each post's most recently pulled row."""
    return P.latest_post_versions(Tables(spark, root).posts)


def q_self_posts(spark, root):
    """Landed rows of text posts."""
    return P.self_posts(Tables(spark, root).posts)


def q_drop_stickied(spark, root):
    """Landed rows that are not pinned."""
    return P.drop_stickied(Tables(spark, root).posts)


def q_posts_in_time_range(spark, root, time_range: str = "month", as_of=None):
    """Landed rows created within a month before the latest daily run."""
    posts = Tables(spark, root).posts
    return P.within_time_range(posts, time_range, M.resolve_as_of(posts, as_of))


def q_project_posts(spark, root):
    """Landed rows flattened into the staging column names."""
    return P.project_posts(Tables(spark, root).posts)


def q_conform_staged(spark, root):
    """Flattened rows cast to the staging types."""
    return P.conform(P.project_posts(Tables(spark, root).posts))


def q_epoch_to_timestamp(spark, root):
    """Creation times as UTC timestamps and dates."""
    posts = Tables(spark, root).posts.select("id", "created_utc").distinct()
    ts = times.epoch_to_timestamp(F.col("created_utc"))
    return posts.select("id", "created_utc", ts.alias("created_ts"), F.to_date(ts).alias("post_date"))


def q_collapse_newlines(spark, root):
    """Bodies of current post versions with line-feed runs collapsed."""
    latest = P.latest_post_versions(Tables(spark, root).posts)
    return latest.select(F.col("id").alias("post_id"), tx.collapse_newlines(F.col("selftext")).alias("text_cleaned"))


def q_ticker_mentions(spark, root):
    """Watchlist tickers each current post names, with title and body counts."""
    t = Tables(spark, root)
    m = latest_mentions(t.posts, t.watchlist)
    return m.select(F.col("id").alias("post_id"), "stock", "title_mentions", "body_mentions")


def q_ticker_mentions_case_sensitive(spark, root):
    """Exact-case ticker mentions."""
    t = Tables(spark, root)
    m = latest_mentions(t.posts, t.watchlist, case_sensitive=True)
    return m.select(F.col("id").alias("post_id"), "stock", "title_mentions", "body_mentions")


def _strip(spark, root, whole_word: bool):
    t = Tables(spark, root)
    latest = P.latest_post_versions(t.posts)
    rows = mentioned_tickers(latest, t.watchlist, keys=["id", "title"])
    fn = tx.strip_ticker_whole_word if whole_word else tx.strip_ticker
    return rows.select(F.col("id").alias("post_id"), "stock", fn(F.col("title"), F.col("stock")).alias("title_cleaned"))


def q_strip_ticker_titles(spark, root):
    """Titles with every exact-case occurrence of the mentioned ticker removed."""
    return _strip(spark, root, whole_word=False)


def q_strip_ticker_whole_word(spark, root):
    """Titles with whole-word occurrences of the mentioned ticker removed."""
    return _strip(spark, root, whole_word=True)


def q_post_hot_scores(spark, root):
    """Hot rank of every current post."""
    latest = P.latest_post_versions(Tables(spark, root).posts.select("id", "retrieved_utc", "created_utc", "ups", "downs"))
    return latest.select("id", (F.col("ups") - F.col("downs")).alias("score"), sort_key("hot").alias("hot"))


def q_top_posts(spark, root, sort_method: str = "new", limit: int = DEFAULT_LIMIT):
    """The first posts of the whole table by a sort order."""
    if sort_method == "relevance":
        raise ValueError("relevance needs a ticker")
    latest = P.latest_post_versions(Tables(spark, root).posts.select(
        "id", "retrieved_utc", "created_utc", "ups", "downs", "num_comments"))
    return top_n(latest, sort_key(sort_method), limit).select("id", "sort_key", "rank")


def q_top_posts_per_ticker(spark, root, limit: int = DEFAULT_LIMIT, as_of=None):
    """Newest self posts per watchlist ticker, pinned included."""
    t = Tables(spark, root)
    posts = t.posts if as_of is None else P.visible_at(t.posts, as_of)
    pairs = (mentioned_tickers(P.self_posts(posts), t.watchlist, keys=["id", "retrieved_utc", "created_utc"])
             .join(P.latest_pulls(posts), ["id", "retrieved_utc"]).dropDuplicates(["id", "stock"]))
    ranked = top_n_per_group(pairs, ["stock"], F.col("created_utc"), limit)
    return ranked.select("stock", F.col("id").alias("post_id"),
                         times.epoch_to_timestamp(F.col("created_utc")).alias("created_utc"), "rank")


def q_search_posts(spark, root, ticker: str = DEFAULT_TICKER, limit: int = DEFAULT_LIMIT,
                   sort_method: str = "new", time_range: str = "all", as_of=None):
    """One forum search for a ticker."""
    return OD.search_posts(spark, Tables(spark, root).posts, ticker, limit, sort_method, time_range, as_of)


def q_staged_posts(spark, root, as_of=None):
    """The latest daily run's staged rows."""
    t = Tables(spark, root)
    return M.staged_posts(t.posts, t.watchlist, as_of)


def q_ingest_counts(spark, root, as_of=None):
    """Staged rows per watchlist ticker and in total."""
    t = Tables(spark, root)
    return Q.ingest_counts(M.staged_posts(t.posts, t.watchlist, as_of), t.watchlist)


def q_check_not_empty(spark, root, as_of=None, on_failure: str = "log"):
    """The non-empty check on the latest run's staged rows."""
    t = Tables(spark, root)
    return Q.check_not_empty(M.staged_posts(t.posts, t.watchlist, as_of), "staged_posts", on_failure)


# ---- text ---------------------------------------------------------------------------

def _latest_tokens(t: Tables) -> DataFrame:
    latest = P.latest_post_versions(t.posts).select(F.col("id").alias("post_id"), "title", "selftext")
    return tokenize(latest, ["post_id"], {"title": "title", "text": "selftext"})


def q_tokenize_text(spark, root):
    """Word tokens of current titles and bodies."""
    return _latest_tokens(Tables(spark, root))


def q_filter_tokens(spark, root):
    """Word tokens without stop words and non-alphabetic tokens."""
    t = Tables(spark, root)
    return filter_tokens(_latest_tokens(t), t.word_lists)


def q_lemmatize_tokens(spark, root):
    """Kept tokens with their normalised term."""
    t = Tables(spark, root)
    return lemmatize(filter_tokens(_latest_tokens(t), t.word_lists), t.lemmas)


def q_normalize_text(spark, root):
    """Normalised title and body of each current post."""
    t = Tables(spark, root)
    latest = P.latest_post_versions(t.posts).select(F.col("id").alias("post_id"), "title", "selftext")
    out = normalize_columns(latest, {"title_cleaned": "title", "text_cleaned": "selftext"}, t.word_lists, t.lemmas)
    return out.select("post_id", "title_cleaned", "text_cleaned")


def q_lexicon_build(spark, root):
    """One valence per lower-cased lexicon token."""
    return lexicon_build(Tables(spark, root).lexicon)


def q_score_titles(spark, root):
    """Sentiment of every distinct landed title."""
    t = Tables(spark, root)
    return score_texts(t.posts, lexicon_build(t.lexicon), t.word_lists, "title")


def q_score_posts(spark, root, as_of=None):
    """The latest run's staged rows, normalised and scored."""
    t = Tables(spark, root)
    return M.score_staged(M.staged_posts(t.posts, t.watchlist, as_of), t.lexicon, t.lemmas, t.word_lists)


def q_token_frequencies(spark, root):
    """Term counts in the posts about each watchlist ticker.

    Tickers are matched where the posts are read; only the last pulls that name one fetch their text, and terms are
    counted as they are found.
    """
    t = Tables(spark, root)
    pull = ["id", "retrieved_utc"]
    about = (mentioned_tickers(P.self_posts(t.posts), t.watchlist, keys=pull).join(P.latest_pulls(t.posts), pull)
             .groupBy(*pull).agg(F.collect_set("stock").alias("stocks")))
    texts = t.posts.select(*pull, "title", "selftext").join(about, pull).dropDuplicates(pull)
    found = add_terms(texts, {"in_title": "title", "in_text": "selftext"}, t.word_lists, t.lemmas)
    every = F.concat("in_title", F.coalesce("in_text", F.array().cast("array<string>")))
    counts = F.concat(F.transform(every, lambda x: F.struct(x.alias("term"), F.lit(1).alias("n"), F.lit(0).alias("n_posts"))),
                      F.transform(F.array_distinct(every), lambda x: F.struct(x.alias("term"), F.lit(0).alias("n"), F.lit(1).alias("n_posts"))))
    return (found.select("stocks", F.inline(counts)).select(F.explode("stocks").alias("stock"), "term", "n", "n_posts")
            .groupBy("stock", "term").agg(F.sum("n").alias("n"), F.sum("n_posts").alias("n_posts")))


def q_top_terms_per_ticker(spark, root, k: int = 20):
    """The k most frequent terms per ticker."""
    freq = q_token_frequencies(spark, root)
    ranked = top_n_per_group(freq.withColumnRenamed("term", "id"), ["stock"], F.col("n"), k)
    return ranked.select("stock", "rank", F.col("id").alias("term"), "n", "n_posts")


def q_approx_top_terms(spark, root):
    """Heavy-hitter terms of current titles and bodies."""
    t = Tables(spark, root)
    latest = P.latest_post_versions(t.posts).select("id", "title", "selftext")
    terms = lemmatize(filter_tokens(tokenize(latest, ["id"], {"title": "title", "text": "selftext"}),
                                    t.word_lists), t.lemmas)
    return SK.heavy_hitters(terms.select("term"))


# ---- monitor, history and rollups -----------------------------------------------------

def q_watchlist_monitor(spark, root, as_of=None, warehouse: str | None = None):
    """The latest daily monitor run, written to staging and history; its history rows.

    ``warehouse`` is the folder of the job tables (default: a new one).
    """
    t = Tables(spark, root)
    wh = J.Warehouse(spark, warehouse or workspace(spark, "watchlist_monitor"))
    return J.run_watchlist_monitor(wh, t.posts, t.watchlist, t.lexicon, t.lemmas, t.word_lists, as_of)


def q_monitor_backfill(spark, root):
    """The monitor replayed at the end of every landing day, written as the history."""
    t = Tables(spark, root)
    wh = J.Warehouse(spark, workspace(spark, "monitor_backfill"))
    return J.run_backfill(wh, t.posts, t.watchlist, t.lexicon, t.lemmas, t.word_lists)


def q_history_purge_deleted(spark, root):
    """The replayed history without the text and author names of posts since deleted at the source."""
    t = Tables(spark, root)
    wh = J.Warehouse(spark, workspace(spark, "history_purge_deleted"))
    J.run_backfill(wh, t.posts, t.watchlist, t.lexicon, t.lemmas, t.word_lists)
    return J.purge_deleted(wh, t.posts)


def rollup_history(spark, root) -> DataFrame:
    """The replayed history with the columns rollups read (text left unnormalised)."""
    t = Tables(spark, root)
    return M.monitor_backfill(t.posts, t.watchlist, t.lexicon, t.lemmas, t.word_lists, normalize=False)


def q_daily_sentiment_rebuild(spark, root):
    """The daily sentiment table rebuilt from the replayed history and swapped in whole."""
    wh = J.Warehouse(spark, workspace(spark, "daily_sentiment_rebuild"))
    return J.refresh_daily_sentiment(wh, rollup_history(spark, root))


def q_daily_sentiment_dedupe(spark, root):
    """The daily sentiment table counting each post's latest load only."""
    wh = J.Warehouse(spark, workspace(spark, "daily_sentiment_dedupe"))
    return J.refresh_daily_sentiment(wh, rollup_history(spark, root), dedupe=True)


def q_weekly_sentiment(spark, root):
    """Ticker-by-week sentiment from the replayed history."""
    return R.weekly_sentiment(rollup_history(spark, root))


def q_sentiment_rolling_7d(spark, root):
    """Seven-day trailing sentiment per ticker and day."""
    return R.rolling_7d(rollup_history(spark, root))


def q_sentiment_by_forum(spark, root):
    """Sentiment per forum and ticker."""
    return R.sentiment_by_forum(rollup_history(spark, root))


def all_pull_history(t: Tables) -> DataFrame:
    """Every distinct self, unpinned pulled row once per watchlist ticker it names, scored."""
    rows = P.drop_stickied(P.self_posts(P.distinct_pulls(t.posts)))
    m = mentioned_tickers(rows, t.watchlist, keys=["id", "retrieved_utc"])
    scores = score_texts(rows, lexicon_build(t.lexicon), t.word_lists, "title")
    narrow = rows.select("id", "retrieved_utc", "created_utc", "title", "ups", "downs", "num_comments")
    return (narrow.join(m, ["id", "retrieved_utc"]).join(scores, "title", "left")
            .select(F.col("id").alias("post_id"), "stock",
                    times.epoch_to_timestamp(F.col("created_utc")).alias("created_utc"),
                    F.col("ups").alias("upvote"), F.col("downs").alias("downvote"),
                    F.col("num_comments").alias("comments"), "neg", "pos", "compound"))


def q_daily_sentiment_all_posts(spark, root):
    """Ticker-by-day sentiment over every landed pull."""
    return R.daily_sentiment(all_pull_history(Tables(spark, root)))


def q_approx_compound_quantiles(spark, root):
    """Approximate median and 90th percentile of compound per ticker."""
    return SK.compound_quantiles(all_pull_history(Tables(spark, root)))


def _daily_mentions(t: Tables) -> DataFrame:
    posts = t.posts.withColumn("post_date", F.to_date(times.epoch_to_timestamp(F.col("created_utc"))))
    m = latest_mentions(posts, t.watchlist, ["post_date"])
    return m.select(F.col("stock").alias("ticker"), "post_date", "id", "title_mentions")


def q_mention_counts_daily(spark, root):
    """Posts mentioning each watchlist ticker per day."""
    rows = _daily_mentions(Tables(spark, root))
    return (rows.groupBy("ticker", "post_date")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("title_mentions") > 0, F.lit(1))).alias("title_posts")))


def q_approx_distinct_posts_daily(spark, root):
    """Approximate distinct posts per ticker and day."""
    return SK.approx_distinct_daily(_daily_mentions(Tables(spark, root)))


# ---- on-demand runs -------------------------------------------------------------------

def q_ticker_sentiment_run(spark, root, ticker: str = DEFAULT_TICKER, limit: int = DEFAULT_LIMIT,
                           sort_method: str = "new", time_range: str = "all", as_of=None,
                           warehouse: str | None = None):
    """One on-demand run for a ticker, written to staging and history; its history rows.

    ``warehouse`` is the folder of the job tables (default: a new one).
    """
    t = Tables(spark, root)
    wh = J.Warehouse(spark, warehouse or workspace(spark, "ticker_sentiment_run"))
    return J.run_ticker_sentiment(wh, t.posts, t.lexicon, t.lemmas, t.word_lists, ticker, limit,
                                  sort_method, time_range, as_of)


def q_per_ticker_search_union(spark, root, limit: int = DEFAULT_LIMIT, sort_method: str = "new",
                              time_range: str = "all", as_of=None):
    """The on-demand run for every watchlist ticker, concatenated."""
    t = Tables(spark, root)
    return OD.per_ticker_search_union(t.posts, t.watchlist, t.lexicon, t.lemmas, t.word_lists, limit,
                                      sort_method, time_range, as_of)


def q_request_validation(spark, root):
    """Each trigger's validity, reason and effective options; invalid ones quarantined."""
    wh = J.Warehouse(spark, workspace(spark, "request_validation"))
    return J.validate_and_quarantine_requests(wh, Tables(spark, root).run_requests).select(*VALIDATION_COLUMNS)


def q_request_batch_sentiment(spark, root):
    """Every valid trigger answered as of its request time and appended to history."""
    t = Tables(spark, root)
    wh = J.Warehouse(spark, workspace(spark, "request_batch_sentiment"))
    return J.run_request_batch(wh, t.posts, t.run_requests, t.lexicon, t.lemmas, t.word_lists)


def q_warehouse_catch_up(spark, root, warehouse: str | None = None):
    """The daily sentiment of a lasting warehouse after working through all that has landed since its last run.

    Runs with the same ``warehouse`` folder continue each other; without one, the first run of a new one is done.
    """
    t = Tables(spark, root)
    wh = CU.LastingWarehouse(spark, warehouse or workspace(spark, "warehouse"))
    CU.catch_up(wh, t.posts, t.watchlist, t.run_requests, t.price_bars, t.lexicon, t.lemmas, t.word_lists)
    return R.ordered(wh.daily_sentiment())


def q_run_id_times(spark, root):
    """Times embedded in manual run ids against the trigger times."""
    return run_id_times(Tables(spark, root).run_requests)


# ---- landing reports ------------------------------------------------------------------

def q_duplicate_pull_report(spark, root):
    """How often each post landed and whether it changed."""
    return Q.duplicate_pull_report(Tables(spark, root).posts)


def q_late_landing_report(spark, root, min_days: float = 30):
    """Posts first landing at least 30 days after creation."""
    return Q.late_landing_report(Tables(spark, root).posts, min_days)


def q_posts_landing_validation(spark, root):
    """Landed rows the staging step cannot take, quarantined with the first failing rule."""
    wh = J.Warehouse(spark, workspace(spark, "posts_landing_validation"))
    J.validate_landed_posts(wh, Tables(spark, root).posts)
    return wh.read_quarantine("posts")


# ---- prices ---------------------------------------------------------------------------

def q_price_bars_parse(spark, root):
    """Typed bars of every distinct landed row."""
    return PR.parse_bars(Tables(spark, root).price_bars).select(*PR.PARSED_COLUMNS)


def q_watchlist_prices(spark, root):
    """Typed bars of watchlist tickers."""
    t = Tables(spark, root)
    return PR.watchlist_bars(PR.parse_bars(t.price_bars), t.watchlist)


def q_tickers_without_prices(spark, root):
    """Watchlist tickers with no landed bars."""
    t = Tables(spark, root)
    return PR.tickers_without_prices(t.watchlist, t.price_bars)


def q_price_refresh(spark, root):
    """Each watchlist ticker's history from its latest payload, swapped in as the prices table."""
    t = Tables(spark, root)
    wh = J.Warehouse(spark, workspace(spark, "price_refresh"))
    return J.refresh_prices(wh, t.price_bars, t.watchlist)


def q_price_coverage(spark, root):
    """Rows and date range per ticker after the refresh."""
    t = Tables(spark, root)
    return PR.price_coverage(PR.refresh_prices(t.price_bars, t.watchlist))


def q_price_daily_returns(spark, root):
    """Daily adjusted returns from the refreshed prices."""
    t = Tables(spark, root)
    return PR.daily_returns(PR.refresh_prices(t.price_bars, t.watchlist))


def q_prices_upsert(spark, root):
    """All payloads merged into the merged price table, the latest fetch winning per day."""
    wh = J.Warehouse(spark, workspace(spark, "prices_upsert"))
    return J.merge_prices(wh, Tables(spark, root).price_bars)


def q_corporate_actions(spark, root):
    """Splits and dividends from the merged history."""
    return PR.corporate_actions(PR.upsert_prices(PR.parse_bars(Tables(spark, root).price_bars)))


def q_stale_price_tickers(spark, root, as_of_date=None, max_age: int = 7):
    """Watchlist tickers whose prices are missing or older than a week at the last fetch."""
    t = Tables(spark, root)
    bars = t.price_bars
    if as_of_date is None:
        as_of_date = bars.agg(F.to_date(times.instant_to_utc_ntz(F.max("fetched_utc")))).scalar()
    return PR.stale_tickers(bars, t.watchlist, as_of_date, max_age)


def q_price_bar_quality(spark, root):
    """Landed bars failing a validation rule, written to the price quarantine."""
    wh = J.Warehouse(spark, workspace(spark, "price_bar_quality"))
    return J.quarantine_price_bars(wh, Tables(spark, root).price_bars)


def q_sentiment_price_daily(spark, root):
    """Daily sentiment beside the adjusted close and the next day's return."""
    t = Tables(spark, root)
    return PR.sentiment_with_prices(R.daily_sentiment(rollup_history(spark, root)),
                                    PR.refresh_prices(t.price_bars, t.watchlist))


def q_watchlist_coverage_report(spark, root):
    """Post and price coverage of every watchlist ticker."""
    t = Tables(spark, root)
    tickers = t.watchlist.select(F.col("ticker")).where(F.col("ticker").isNotNull()).distinct()
    posts = (_daily_mentions(t).groupBy("ticker")
             .agg(F.count(F.lit(1)).alias("posts"), F.min("post_date").alias("first_mention"),
                  F.max("post_date").alias("last_mention")))
    prices = (PR.refresh_prices(t.price_bars, t.watchlist).groupBy("ticker")
              .agg(F.count(F.lit(1)).alias("price_days"), F.max("trade_date").alias("last_trade_date")))
    return (tickers.join(posts, "ticker", "left").join(prices, "ticker", "left")
            .select("ticker", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"), "first_mention",
                    "last_mention", F.coalesce("price_days", F.lit(0)).cast("bigint").alias("price_days"),
                    "last_trade_date"))


# ---- streams: the landed table files read as a file stream -----------------------------

def q_monitor_stream(spark, root):
    """The incremental monitor over the landed post files; the history it appended."""
    from tickerpulse.streaming.common import run_to_end, table_stream
    from tickerpulse.streaming.monitor import MonitorStream
    t = Tables(spark, root)
    job = MonitorStream(spark, workspace(spark, "monitor_stream"), t.watchlist, t.lexicon, t.lemmas, t.word_lists)
    run_to_end(job.start(table_stream(spark, root, "posts")))
    return job.read_history()


def q_daily_sentiment_stream(spark, root):
    """The daily sentiment table kept current from the incremental monitor's history."""
    from tickerpulse.streaming.common import run_to_end, table_stream
    from tickerpulse.streaming.monitor import MonitorStream
    from tickerpulse.streaming.rollup import DailySentimentStream, history_stream
    t = Tables(spark, root)
    base = workspace(spark, "daily_sentiment_stream")
    monitor = MonitorStream(spark, f"{base}/monitor", t.watchlist, t.lexicon, t.lemmas, t.word_lists)
    run_to_end(monitor.start(table_stream(spark, root, "posts")))
    daily = DailySentimentStream(spark, f"{base}/daily", monitor.history_path)
    run_to_end(daily.start(history_stream(spark, monitor.history_path)))
    return daily.read()


def q_mention_counts_stream(spark, root):
    """Hourly mention counts from the post stream, late rows dropped."""
    from tickerpulse.streaming.common import run_to_end, table_stream
    from tickerpulse.streaming.mentions import MentionCountsStream
    t = Tables(spark, root)
    job = MentionCountsStream(spark, workspace(spark, "mention_counts_stream"), t.watchlist)
    run_to_end(job.start(table_stream(spark, root, "posts")))
    job.flush()
    return job.read()


def q_price_bars_stream(spark, root):
    """The merged price history maintained from the payload stream."""
    from tickerpulse.streaming.common import run_to_end, table_stream
    from tickerpulse.streaming.prices import PriceMergeStream
    job = PriceMergeStream(spark, workspace(spark, "price_bars_stream"))
    run_to_end(job.start(table_stream(spark, root, "price_bars")))
    return job.read()


def q_request_stream(spark, root):
    """Triggers answered as they arrive; the scored rows appended."""
    from tickerpulse.streaming.common import run_to_end, table_stream
    from tickerpulse.streaming.requests import RequestStream
    t = Tables(spark, root)
    job = RequestStream(spark, workspace(spark, "request_stream"), lambda: read_table(spark, root, "posts"),
                        t.lexicon, t.lemmas, t.word_lists)
    run_to_end(job.start(table_stream(spark, root, "run_requests")))
    return job.read_history()


# ---- trading sessions -----------------------------------------------------------------

def _session_inputs(spark, root) -> tuple[Tables, DataFrame, DataFrame]:
    """The landed tables, the refreshed prices, and the sentiment of each session with its next return."""
    t = Tables(spark, root)
    prices = PR.refresh_prices(t.price_bars, t.watchlist)
    counted = S.session_posts(t.posts, t.watchlist, t.lexicon, t.word_lists, t.trading_days)
    return t, prices, S.session_sentiment(counted, S.next_returns(prices, t.trading_days))


def q_session_sentiment(spark, root):
    """What was known about each ticker at a session's close, beside the return up to the next close."""
    return _session_inputs(spark, root)[2]


def q_sentiment_lead_lag(spark, root, most: int = 5):
    """Whether mood leads the price or follows it: correlations at lags of up to ``most`` sessions."""
    t, prices, sessions = _session_inputs(spark, root)
    return S.lead_lag(sessions, prices, t.trading_days, most)


def q_sentiment_backtest(spark, root, held: int = 5):
    """What holding the best-liked tickers from close to close would have earned."""
    t, prices, sessions = _session_inputs(spark, root)
    return S.backtest(store.materialize(sessions), S.next_returns(prices, t.trading_days), t.trading_days, held)


def q_return_direction_forecast(spark, root, split: str = "2022-01-01", model: str | None = None):
    """The chance that each ticker rises by the next close, for sessions from ``split`` on.

    The model learns from what was known before ``split`` and is saved; a folder given as ``model`` is used as it is.
    """
    t, prices, found = _session_inputs(spark, root)
    rows = store.materialize(FC.session_features(found, S.next_returns(prices, t.trading_days), t.trading_days))
    model = model or FC.learn_direction(rows, split, workspace(spark, "direction-model"))
    return FC.forecast_direction(rows.where(F.col("trade_date") >= F.lit(split).cast("date")), model)


def q_price_gaps(spark, root, end=None):
    """Trading days for which watchlist tickers have no bar."""
    t = Tables(spark, root)
    return S.price_gaps(PR.refresh_prices(t.price_bars, t.watchlist), t.trading_days, end)


# ---- posts over time --------------------------------------------------------------------

def q_post_versions(spark, root):
    """The daily pulls of each post, compacted into stretches of equal content."""
    return P.post_versions(Tables(spark, root).posts)


def q_contextual_lemmatize(spark, root):
    """The words of each current title with their part of speech in it, and the lemma that goes with that."""
    t = Tables(spark, root)
    titles = P.latest_post_versions(t.posts.select("id", "retrieved_utc", "title")).select("id", "title")
    return contextual_terms(titles, learn_tags(t.tagged_tokens), t.lemmas, t.word_lists)


def q_mention_spikes(spark, root, window: int = 28, factor: int = 3, least: int = 5):
    """Days on which a ticker is mentioned far more often than in the four weeks before."""
    return mention_spikes(store.materialize(q_mention_counts_daily(spark, root)), window, factor, least)


def q_watchlist_candidates(spark, root):
    """Tickers that people write about with a dollar sign and that the watchlist lacks."""
    t = Tables(spark, root)
    return unlisted_cashtags(t.posts, t.watchlist)
