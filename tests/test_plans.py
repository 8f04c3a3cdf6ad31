"""Physical plans: no Python UDFs, no nested-loop joins, limits pushed before shuffles."""

from __future__ import annotations

import re

import pytest

from tickerpulse.operators.tokens import normalize_columns
from tickerpulse.plans import catalog
from tickerpulse.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["q_score_titles", "q_normalize_text", "q_staged_posts", "q_ticker_mentions",
                                  "q_mention_counts_daily", "q_top_posts_per_ticker"])
def test_jvm_only_and_no_nested_loops(spark, sf_small, name):
    df = getattr(catalog, name)(spark, sf_small)
    df.collect()
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin",
                 "CartesianProduct"):
        assert node not in plan, (name, node)


def test_per_ticker_limit_runs_before_the_shuffle(spark, sf_small):
    df = catalog.q_top_posts_per_ticker(spark, sf_small)
    df.explain()
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_scan_prunes_columns_and_pushes_time_filter(spark, sf_small):
    from tickerpulse.operators import posts as P
    df = P.within_time_range(read_table(spark, sf_small, "posts"), "week", "2022-06-01T00:00:00").select("id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_utc), GreaterThan(created_utc" in plan
    assert "ReadSchema: struct<id:string,created_utc:double>" in plan


def test_monitor_shuffles_text_of_winners_only(spark, sf_small):
    plan = catalog.q_staged_posts(spark, sf_small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    # Dropping copies of the winners, which carry their ticker, moves text as first values.
    assert len(shuffled) > 2 and not any(re.search(r"\b(title|selftext)#", row) for row in shuffled)
    assert all("stock#" in row for row in shuffled if "first#" in row)


@pytest.mark.parametrize("name", ["ticker_mentions", "mention_counts_daily", "post_hot_scores", "top_posts", "top_posts_per_ticker",
                                  "watchlist_candidates"])
def test_counts_and_ranks_shuffle_no_text(spark, sf_small, name):
    plan = getattr(catalog, f"q_{name}")(spark, sf_small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffled and not any(re.search(r"\b(title|selftext)#", row) for row in shuffled)
    if name in ("post_hot_scores", "top_posts"):
        assert "selftext" not in plan and "title" not in plan


def test_empty_texts_are_not_looked_up(spark, sf_small):
    words = [read_table(spark, sf_small, t) for t in ("word_lists", "lemmas")]
    texts = spark.createDataFrame([("",)] * 500 + [(None,)] * 500 + [("Fell",)], "a string")
    out = normalize_columns(texts, {"b": "a"}, *words)
    assert {(r["a"], r["b"]): r["count"] for r in out.groupBy("a", "b").count().collect()} == {("", ""): 500, (None, None): 500, ("Fell", "fall"): 1}
