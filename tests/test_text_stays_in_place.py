"""Texts are worked on where they are: only what they are joined or written by is shuffled."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import lemmas_df, lexicon_df, post, posts_df, ts, watchlist_df, word_lists_df
from tickerpulse.operators.tokens import normalize_columns
from tickerpulse.plans import catalog, jobs, monitor
from tickerpulse.schemas import SCORED, STAGED


def _shuffled(df: DataFrame) -> list[str]:
    """The columns of each shuffle, those of small tables that are looked up left out."""
    jvm = df.sparkSession._jvm
    plan = df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.partition("===== Subqueries =====")[0])


def test_texts_are_normalised_without_a_shuffle(spark):
    texts = spark.range(9).select(F.concat(F.lit("The shares fell "), F.col("id").cast("string")).alias("text"))
    out = normalize_columns(texts, {"cleaned": "text"}, word_lists_df(spark), lemmas_df(spark))
    assert _shuffled(out) == []
    assert {r["cleaned"] for r in out.collect()} == {"share fall"}


def test_staged_rows_are_scored_without_a_shuffle(spark):
    staged = spark.createDataFrame([], STAGED)
    assert _shuffled(monitor.score_staged(staged, lexicon_df(spark), lemmas_df(spark), word_lists_df(spark))) == []


def test_a_load_date_keeps_a_row_for_each_request(spark):
    posts = posts_df(spark, [post("a", 1_600_000_000, "ZAPP good")])
    # Triggers made up for the test: two on one day, one on the next.
    triggers = [(f"run{n}", when, '{"ticker": "ZAPP", "limit": 5}') for n, when in
                enumerate([ts(2020, 9, 20, 1), ts(2020, 9, 20, 2), ts(2020, 9, 21)])]
    requests = spark.createDataFrame(triggers, "run_id string, requested_utc timestamp, conf string")
    wh = jobs.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    out = jobs.run_request_batch(wh, posts, requests, lexicon_df(spark), lemmas_df(spark), word_lists_df(spark))
    assert sorted(map(tuple, out.drop("run_id").collect())) == sorted(map(tuple, wh.read_history().collect()))
    assert sorted(r["run_id"] for r in out.collect()) == ["run0", "run1", "run2"]
    # The answers aren't stored a second time, beside the history.
    assert "Join" in out._jdf.queryExecution().optimizedPlan().toString()


def test_days_to_purge_are_found_without_shuffling_text(spark):
    history = spark.createDataFrame([], SCORED).withColumn("load_date", F.to_date("saved_dt_utc"))
    gone = spark.createDataFrame([], "post_id string, no_text boolean, no_author boolean")
    assert not any(re.search(r"\b(text|text_cleaned|author_name)#", row) for row in _shuffled(jobs.days_holding(history, gone)))


def test_terms_are_counted_by_ticker_not_by_post(spark, sf_small):
    shuffled = _shuffled(catalog.q_token_frequencies(spark, sf_small))
    assert any("term#" in row for row in shuffled)
    assert not any("term#" in row and re.search(r"\bid#", row) for row in shuffled)


def test_top_terms_count_each_post_once(spark, tmp_path):
    posts = [post("a", 1_600_000_000, "ZAPP rally rally"), post("b", 1_600_000_000, "ZAPP rally")]
    tables = {"posts": posts_df(spark, posts + posts), "watchlist": watchlist_df(spark, ["ZAPP"]),
              "lemmas": lemmas_df(spark), "word_lists": word_lists_df(spark)}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    top = catalog.q_top_terms_per_ticker(spark, str(tmp_path), 1)
    assert [(r["term"], r["n"], r["n_posts"]) for r in top.collect()] == [("rally", 3, 2)]
    assert not any("term#" in row and "n_posts#" not in row and "sum#" not in row for row in _shuffled(top))
