"""The set-based request batch against answering each request on its own."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.helpers import lemmas_df, lexicon_df, post, posts_df, ts, word_lists_df
from tickerpulse.operators import posts as P
from tickerpulse.operators.mentions import mentions_of
from tickerpulse.operators.search import sort_key
from tickerpulse.plans.jobs import Warehouse, run_request_batch, run_ticker_sentiment


def _one_request(posts, row):
    as_of = row["as_of_us"]
    cands = P.self_posts(P.latest_post_versions(posts, as_of))
    cands = P.within_time_range(cands, row["time_range"], as_of)
    cands = mentions_of(cands, row["ticker"])
    ranked = cands.withColumn("k", sort_key(row["sort_method"])).orderBy(F.col("k").desc(), F.col("id").asc())
    return [r["id"] for r in ranked.limit(row["limit"]).collect()]


def test_batch_results_join_the_history_that_rollups_read(spark, tmp_path):
    posts = posts_df(spark, [post("a", 1_600_000_000, "ZAPP good", retrieved=ts(2020, 9, 14, 0, 5))])
    # Triggers made up for the test; the last one is invalid.
    triggers = [(run, ts(2020, 9, 15), '{"ticker": "ZAPP", "limit": %s}' % limit)
                for run, limit in (("run1", 5), ("run2", 5), ("run3", 0))]
    requests = spark.createDataFrame(triggers, "run_id string, requested_utc timestamp, conf string")
    wh = Warehouse(spark, str(tmp_path))
    words = lexicon_df(spark), lemmas_df(spark), word_lists_df(spark)
    run_ticker_sentiment(wh, posts, *words, "ZAPP", 5)
    got = run_request_batch(wh, posts, requests, *words)
    assert sorted((r["run_id"], r["post_id"], r["compound"] > 0) for r in got.collect()) == [
        ("run1", "a", True), ("run2", "a", True)]
    assert wh.read_history().count() == 3
    assert [r["run_id"] for r in wh.read_quarantine("requests").collect()] == ["run3"]
