"""Builders of small posts rows for tests (all content made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.schemas import POSTS

UTC = dt.timezone.utc


def ts(y, m, d, hh=0, mm=0, ss=0) -> dt.datetime:
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def post(id, created, title, selftext="", ups=1, downs=0, num_comments=0, subreddit="stonks", author="user1",
         stickied=False, is_self=True, retrieved=None) -> tuple:
    """One landed posts row; ``created`` is epoch seconds, ``retrieved`` an aware datetime."""
    retrieved = retrieved or dt.datetime.fromtimestamp(created + 3_600, UTC)
    return (id, float(created), title, selftext, ups, downs, num_comments,
            None if subreddit is None else (subreddit,), f"/r/{subreddit}/comments/{id}/x/",
            None if author is None else (author,), stickied, is_self, retrieved)


def posts_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, POSTS)


def watchlist_df(spark: SparkSession, tickers: list[str | None]) -> DataFrame:
    return spark.createDataFrame([(t, f"{t} Inc" if t else None) for t in tickers], "ticker string, name string")


def word_lists_df(spark: SparkSession) -> DataFrame:
    rows = [("stop", w, None) for w in
            "the of and to a in is that it for was on with be by as this are at from not but very now".split()]
    rows += [("stop", "the", None), ("booster", "very", 0.293), ("booster", "slightly", -0.293),
             ("negator", "not", None), ("negator", "never", None)]
    return spark.createDataFrame(rows, "list string, word string, weight double")


def lemmas_df(spark: SparkSession) -> DataFrame:
    rows = [("fell", "fall", "VERB"), ("shares", "share", "NOUN"), ("reports", "report", "VERB"),
            ("looks", "look", "VERB"), ("earnings", "earning", "NOUN"), ("better", "well", "ADV"),
            ("better", "good", "ADJ"), ("left", "leave", "VERB"), ("left", "left", "ADJ"),
            ("i", "-PRON-", "PRON"), ("rally", "rally", "NOUN")]
    return spark.createDataFrame(rows, "token string, lemma string, pos string")


def lexicon_df(spark: SparkSession) -> DataFrame:
    rows = [("good", 2.0), ("great", 3.0), ("fantastic", 2.5), ("best", 3.0), ("rally", 1.5), (":)", 2.0),
            ("bad", -2.5), ("terrible", -3.0), ("fell", -1.0)]
    return spark.createDataFrame([(t, v, 0.5, [1, 2]) for t, v in rows],
                                 "token string, valence double, std_dev double, ratings array<int>")
