"""Term counts of posts about tickers, on a few hand-made posts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import lemmas_df, post, posts_df, watchlist_df, word_lists_df
from tickerpulse.operators.sketches import heavy_hitters
from tickerpulse.plans import catalog


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("terms")
    posts = posts_df(spark, [post("a", 1_600_000_000, "ZAPP shares fell"), post("b", 1_600_000_000, "ZAPP rally", "rally"),
                             post("c", 1_600_000_000, "nothing fell here")])
    for name, table in {"posts": posts, "watchlist": watchlist_df(spark, ["ZAPP", "QQQQ"]), "lemmas": lemmas_df(spark),
                        "word_lists": word_lists_df(spark)}.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_only_posts_about_a_ticker_count(spark, root):
    got = {tuple(r) for r in catalog.q_token_frequencies(spark, root).collect()}
    assert got == {("ZAPP", "zapp", 2, 2), ("ZAPP", "share", 1, 1), ("ZAPP", "fall", 1, 1), ("ZAPP", "rally", 2, 1)}


def test_top_terms_break_ties_by_term(spark, root):
    got = catalog.q_top_terms_per_ticker(spark, root, k=2).orderBy("rank").collect()
    assert [(r["rank"], r["term"], r["n"]) for r in got] == [(1, "rally", 2), (2, "zapp", 2)]


def test_frequent_terms_reach_their_share_of_all(spark, root):
    got = {tuple(r) for r in catalog.q_approx_top_terms(spark, root).collect()}
    assert got == {("zapp", 2), ("share", 1), ("fall", 2), ("rally", 2), ("nothing", 1), ("here", 1)}
    terms = spark.range(10).select(F.when(F.col("id") < 2, "x").when(F.col("id") < 3, "y").otherwise("z").alias("term"))
    assert {tuple(r) for r in heavy_hitters(terms, 0.2).collect()} == {("x", 2), ("z", 7)}
