"""Spark queries against their DuckDB reference SQL on the same small tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row

from tickerpulse.plans import catalog as C
from tickerpulse.plans import reference_sql as S

TABLES = ["posts", "price_bars", "run_requests", "watchlist", "lexicon", "lemmas", "word_lists"]

PAIRS = {
    "latest_post_versions": (C.q_latest_post_versions, S.LATEST_POSTS),
    "self_posts": (C.q_self_posts, S.SELF_POSTS),
    "drop_stickied": (C.q_drop_stickied, S.NOT_PINNED_POSTS),
    "posts_in_time_range": (C.q_posts_in_time_range, S.POSTS_LAST_MONTH),
    "project_posts": (C.q_project_posts, S.FLATTENED_POSTS),
    "conform_staged": (C.q_conform_staged, S.TYPED_POSTS),
    "epoch_to_timestamp": (C.q_epoch_to_timestamp, S.CREATION_TIMES),
    "collapse_newlines": (C.q_collapse_newlines, S.COLLAPSED_BODIES),
    "ticker_mentions": (C.q_ticker_mentions, S.MENTIONS),
    "strip_ticker_titles": (C.q_strip_ticker_titles, S.STRIPPED_TITLES),
    "mention_counts_daily": (C.q_mention_counts_daily, S.DAILY_MENTIONS),
    "lexicon_build": (C.q_lexicon_build, S.LEXICON_TABLE),
    "duplicate_pull_report": (C.q_duplicate_pull_report, S.PULL_REPORT),
    "late_landing_report": (C.q_late_landing_report, S.LATE_POSTS),
    "price_bars_parse": (C.q_price_bars_parse, S.TYPED_BARS),
    "watchlist_prices": (C.q_watchlist_prices, S.WATCHLIST_BARS),
    "tickers_without_prices": (C.q_tickers_without_prices, S.TICKERS_WITHOUT_BARS),
    "price_refresh": (C.q_price_refresh, S.REFRESHED_PRICES),
    "price_coverage": (C.q_price_coverage, S.PRICE_COVERAGE),
    "price_daily_returns": (C.q_price_daily_returns, S.DAILY_RETURNS),
    "prices_upsert": (C.q_prices_upsert, S.MERGED_PRICES),
    "corporate_actions": (C.q_corporate_actions, S.CORPORATE_ACTIONS),
    "stale_price_tickers": (C.q_stale_price_tickers, S.STALE_TICKERS),
    "request_validation": (C.q_request_validation, S.REQUEST_CHECKS),
    "run_id_times": (C.q_run_id_times, S.RUN_ID_TIMES),
    "top_posts_per_ticker": (C.q_top_posts_per_ticker, S.NEWEST_PER_TICKER),
    "top_posts": (C.q_top_posts, S.NEWEST_POSTS),
    "staged_posts": (C.q_staged_posts, S.STAGED_ROWS),
    "ingest_counts": (C.q_ingest_counts, S.STAGED_COUNTS),
    "tokenize_text": (C.q_tokenize_text, S.WORD_TOKENS),
    "filter_tokens": (C.q_filter_tokens, S.KEPT_TOKENS),
    "lemmatize_tokens": (C.q_lemmatize_tokens, S.TOKEN_TERMS),
    "normalize_text": (C.q_normalize_text, S.NORMALISED_TEXT),
    "watchlist_coverage_report": (C.q_watchlist_coverage_report, S.COVERAGE),
    "score_titles": (C.q_score_titles, S.TITLE_SCORES),
    "daily_sentiment_all_posts": (C.q_daily_sentiment_all_posts, S.DAILY_ALL_PULLS),
    "score_posts": (C.q_score_posts, S.SCORED_RUN),
    "watchlist_monitor": (C.q_watchlist_monitor, S.SCORED_RUN),
}


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


@pytest.fixture(scope="module")
def duck(sf_mid):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_mid, t)}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, sf_mid, duck, name):
    query, sql = PAIRS[name]
    df = query(spark, sf_mid)
    got = Counter(_norm(r) for r in df.collect())
    ref = duck.execute(sql)
    cols = [d[0] for d in ref.description]
    want = Counter(_norm(r) for r in ref.fetchall())
    assert cols == df.columns
    assert got == want, (name, list((got - want).items())[:3], list((want - got).items())[:3])
