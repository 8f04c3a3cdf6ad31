"""Queries on trading sessions and on posts over time, against reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import lexicon_df, post, posts_df, ts, watchlist_df, word_lists_df
from tests.test_reference_sql import _norm
from tickerpulse.operators import mentions, posts, sessions
from tickerpulse.plans import catalog, session_sql

PAIRS = {
    "session_sentiment": session_sql.SESSION_SENTIMENT,
    "sentiment_lead_lag": session_sql.SENTIMENT_LEAD_LAG,
    "price_gaps": session_sql.PRICE_GAPS,
    "post_versions": session_sql.POST_VERSIONS,
    "watchlist_candidates": session_sql.WATCHLIST_CANDIDATES,
    "mention_spikes": session_sql.MENTION_SPIKES,
}


@pytest.fixture(scope="module")
def duck(sf_mid):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("posts", "price_bars", "watchlist", "lexicon", "word_lists", "trading_days"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_mid, t)}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, sf_mid, duck, name):
    df = getattr(catalog, f"q_{name}")(spark, sf_mid)
    got = Counter(_norm(r) for r in df.collect())
    found = duck.execute(PAIRS[name])
    assert [d[0] for d in found.description] == df.columns
    want = Counter(_norm(r) for r in found.fetchall())
    assert got == want, (name, list((got - want).items())[:3], list((want - got).items())[:3])


def _calendar(spark):
    rows = [(dt.date(2021, 1, d), ts(2021, 1, d, 21)) for d in (7, 8, 11, 12)]
    return spark.createDataFrame([*rows, (dt.date(2021, 1, 13), ts(2021, 1, 12, 21))], "trade_date date, closes_utc timestamp")


def test_posts_count_in_the_next_session_to_close(spark):
    at = {"early": ts(2020, 12, 1), "close": ts(2021, 1, 8, 21), "later": ts(2021, 1, 8, 21, 0, 1), "sunday": ts(2021, 1, 10, 3), "late": ts(2021, 1, 12, 22)}
    rows = spark.createDataFrame(list(at.items()), "id string, landed timestamp")
    got = {r["id"]: r["trade_date"].day for r in sessions.next_session(rows, _calendar(spark), "landed").collect()}
    assert got == {"early": 7, "close": 8, "later": 11, "sunday": 11}


def test_later_posts_and_edits_change_no_earlier_session(spark):
    def table(rows):
        counted = sessions.session_posts(posts_df(spark, rows), watchlist_df(spark, ["ZAPP", "ZAPP"]), lexicon_df(spark),
                                         word_lists_df(spark), _calendar(spark))
        returns = spark.createDataFrame([], "ticker string, trade_date date, next_ret double")
        return {(r["trade_date"].day, r["posts"], r["compound"] > 0) for r in sessions.session_sentiment(counted, returns).collect()}

    rows = [post("a", 1, "ZAPP good", retrieved=ts(2021, 1, 7, 9)), post("b", 1, "best", "$zapp", retrieved=ts(2021, 1, 7, 9)),
            post("c", 1, "ZAPP", stickied=True, retrieved=ts(2021, 1, 7, 9)), post("d", 1, "none", retrieved=ts(2021, 1, 7, 9))]
    later = [post("a", 1, "ZAPP terrible", retrieved=ts(2021, 1, 8, 9)), post("c", 1, "ZAPP", retrieved=ts(2021, 1, 8, 9)),
             post("d", 1, "ZAPP", retrieved=ts(2021, 1, 8, 9)), post("e", 1, "ZAPP bad", retrieved=ts(2021, 1, 8, 9))]
    assert table(rows) == {(7, 2, True)}
    assert table(rows + later) == {(7, 2, True), (8, 1, False)}


def test_backtest_holds_the_best_liked(spark):
    day = lambda d: dt.date(2021, 1, d)
    found = spark.createDataFrame([("B", day(7), 1, 0.5, 0.1), ("A", day(7), 1, 0.5, 0.3), ("N", day(7), 1, 0.9, None), ("A", day(11), 1, 0.1, -0.5)],
                                  "ticker string, trade_date date, posts long, compound double, next_ret double")
    returns = spark.createDataFrame([("B", day(7), 0.1), ("A", day(7), 0.3), ("A", day(11), -0.5), ("B", day(11), None)],
                                    "ticker string, trade_date date, next_ret double")
    got = [tuple(r)[1:] for r in sessions.backtest(found, returns, _calendar(spark), 1).orderBy("trade_date").collect()]
    assert got == [(1, 0.3, 0.2, 1.3, 1.2, 0.0), (0, 0.0, 0.0, 1.3, 1.2, 0.0), (1, -0.5, -0.25, 0.65, pytest.approx(0.9), -0.5)]


def test_a_returning_state_starts_a_new_version(spark):
    pulls = [("old", "x", 1), ("old", "x", 2), ("old", None, 3), ("old", "x", 4)]
    rows = [post("a", 1, t, ups=u, author=a, retrieved=ts(2021, 1, u)) for t, a, u in pulls]
    found = posts.post_versions(posts_df(spark, rows + rows[1:2])).orderBy("valid_from").collect()
    assert [(r["author_name"], r["n_pulls"], r["ups"], r["valid_to"] is None) for r in found] == [
        ("x", 2, 2, False), (None, 1, 3, False), ("x", 1, 4, True)]


def test_cashtags(spark):
    text = "$abcd ($EFGH) $IJKL's $TRX.B $420 $ABCDEFG $XY.ZW $abß $ÄB $$MM US$N, ABCD $P2 $Q."
    rows = [post("a", 1, text, "$abcd $zapp"), post("b", 1, "$ABCD", author=None)]
    found = mentions.unlisted_cashtags(posts_df(spark, rows), watchlist_df(spark, ["Zapp", None])).collect()
    assert {(r["ticker"], r["posts"], r["authors"]) for r in found} == {
        ("ABCD", 2, 1), *((t, 1, 1) for t in ("EFGH", "IJKL", "TRX.B", "XY", "MM", "N", "Q"))}
    assert mentions.unlisted_cashtags(posts_df(spark, rows), watchlist_df(spark, [])).where("ticker = 'ZAPP'").count() == 1


def test_exactly_the_bound_is_no_spike(spark):
    first = dt.date(2021, 1, 1)
    # The four days before hold 0, 0, 0 and 4: mean 1, deviation sqrt(3). With 2, 2, 2 and 2, both sides can be equal.
    rows = [("A", first + dt.timedelta(d), n) for d, n in enumerate([2, 2, 2, 2, 2, 3])] + [("B", first + dt.timedelta(3), 4), ("B", first + dt.timedelta(4), 7)]
    daily = spark.createDataFrame(rows, "ticker string, post_date date, posts long")
    found = mentions.mention_spikes(daily, 4, 3, 1).collect()
    assert {(r["ticker"], r["post_date"].day, r["base_mean"]) for r in found} == {("A", 6, 2.0), ("B", 5, 1.0)}
    assert mentions.mention_spikes(daily.where("ticker = 'B'").withColumn("posts", F.expr("if(posts = 7, 1, posts)")), 4, 0, 1).isEmpty()
