"""Streams read a landed table that is a folder of several files."""

from __future__ import annotations

import pytest

from tests.helpers import lemmas_df, lexicon_df, post, posts_df, ts, watchlist_df, word_lists_df
from tickerpulse.plans import catalog
from tickerpulse.schemas import PRICE_BARS


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    """Small tables, each a folder of two files or more; the triggers are made up for the test."""
    landed = [post("a", 1_600_000_000, "ZAPP good"), post("b", 1_600_090_000, "ZAPP fell")]
    bars = [(n, "ZAPP", ts(2020, 9, 10 + n), "2020-09-09", "1", "2", "1", "2", str(n), "5", "0", "1") for n in (1, 2)]
    triggers = [(f"run{n}", ts(2020, 9, 20), f'{{"ticker": "ZAPP", "limit": {n}}}') for n in (1, 2)]
    tables = {"posts": posts_df(spark, landed), "price_bars": spark.createDataFrame(bars, PRICE_BARS),
              "run_requests": spark.createDataFrame(triggers, "run_id string, requested_utc timestamp, conf string"),
              "watchlist": watchlist_df(spark, ["ZAPP"]), "lexicon": lexicon_df(spark), "lemmas": lemmas_df(spark),
              "word_lists": word_lists_df(spark)}
    base = tmp_path_factory.mktemp("tables")
    for name, df in tables.items():
        df.repartition(2).write.parquet(f"{base}/{name}.parquet")
    return str(base)


def test_monitor(spark, root):
    assert sorted(r["post_id"] for r in catalog.q_monitor_stream(spark, root).collect()) == ["a", "b"]


def test_mention_counts(spark, root):
    assert [(r["ticker"], r["posts"]) for r in catalog.q_mention_counts_stream(spark, root).collect()] == [("ZAPP", 1)] * 2


def test_price_bars(spark, root):
    assert [(r["ticker"], r["adj_close"]) for r in catalog.q_price_bars_stream(spark, root).collect()] == [("ZAPP", 2.0)]


def test_daily_sentiment(spark, root):
    assert [(r["ticker"], r["posts"]) for r in catalog.q_daily_sentiment_stream(spark, root).collect()] == [("ZAPP", 1)] * 2


def test_requests(spark, root):
    found = catalog.q_request_stream(spark, root).collect()
    assert sorted((r["run_id"], r["post_id"]) for r in found) == [("run1", "b"), ("run2", "a"), ("run2", "b")]
