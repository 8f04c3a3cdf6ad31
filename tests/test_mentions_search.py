"""Ticker matching, search ordering and the monitor's selection."""

from __future__ import annotations

import pytest

from tests.helpers import  post, posts_df, ts, watchlist_df
from tickerpulse.operators.mentions import mentioned_tickers, ticker_mentions
from tickerpulse.plans import monitor as M


def test_mentions_rules(spark):
    rows = [post("a", 1, "$zapp and ZAPP's (ZAPP)", "ZAPPER zapp.", author=None),
            post("b", 1, "TRX.B up", None), post("c", 1, "nothing here", "HOPE Hope"),
            post("d", 1, "GO go GO", "")]
    wl = watchlist_df(spark, ["ZAPP", "TRX.B", "HOPE", "GO", "ZAPP", None])
    got = {(r["id"], r["stock"]): (r["title_mentions"], r["body_mentions"])
           for r in ticker_mentions(posts_df(spark, rows), wl).collect()}
    assert got == {("a", "ZAPP"): (3, 1), ("b", "TRX.B"): (1, 0), ("c", "HOPE"): (0, 2), ("d", "GO"): (3, 0)}
    exact = {(r["id"], r["stock"]): (r["title_mentions"], r["body_mentions"])
             for r in ticker_mentions(posts_df(spark, rows), wl, case_sensitive=True).collect()}
    assert exact == {("a", "ZAPP"): (2, 0), ("b", "TRX.B"): (1, 0), ("c", "HOPE"): (0, 1), ("d", "GO"): (2, 0)}
    pairs = {(r["id"], r["stock"]) for r in mentioned_tickers(posts_df(spark, rows), wl).collect()}
    assert pairs == set(got)


def test_empty_watchlist_gives_empty_with_schema(spark):
    wl = spark.createDataFrame([], "ticker string, name string")
    out = ticker_mentions(posts_df(spark, [post("a", 1, "ZAPP")]), wl)
    assert out.count() == 0 and out.columns == ["id", "stock", "title_mentions", "body_mentions"]


def test_monitor_limit_before_pinned_filter(spark):
    # three matching posts, the newest pinned, limit 2: one row remains
    rows = [post("p1", 100, "ZAPP a"), post("p2", 200, "ZAPP b"), post("p3", 300, "ZAPP c", stickied=True)]
    staged = M.staged_posts(posts_df(spark, rows), watchlist_df(spark, ["ZAPP"]), ts(2021, 1, 1), limit=2)
    assert [r["post_id"] for r in staged.collect()] == ["p2"]


def test_monitor_two_tickers_and_strip_own_ticker(spark):
    rows = [post("p1", 100, "BYND vs ACME", author=None)]
    staged = M.staged_posts(posts_df(spark, rows), watchlist_df(spark, ["BYND", "ACME", "BYND"]), ts(2021, 1, 1))
    got = {r["stock"]: (r["title_cleaned"], r["author_name"]) for r in staged.collect()}
    assert got == {"BYND": (" vs ACME", None), "ACME": ("BYND vs ", None)}
