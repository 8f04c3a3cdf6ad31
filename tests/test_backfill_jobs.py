"""The replayed monitor against a brute-force replay, and the sinks the jobs use."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import lemmas_df, lexicon_df, post, posts_df, ts, watchlist_df, word_lists_df
from tickerpulse.operators import posts as P
from tickerpulse.operators.mentions import mentioned_tickers
from tickerpulse.plans import jobs as J
from tickerpulse.plans import monitor as M
from tickerpulse.sources import store
from tickerpulse.sources.tables import read_table


def _brute_force(posts, watchlist, limit):
    """Every candidate version expanded into every run it is current for, then ranked."""
    rows = P.distinct_pulls(posts)
    v = M._versions(rows)
    runs = rows.select(F.floor(F.unix_micros("retrieved_utc") / F.lit(M.DAY)).cast("bigint").alias("day")).distinct()
    last = runs.agg(F.max("day")).first()[0]
    c = v.where("is_self").join(mentioned_tickers(rows, watchlist, keys=["id", "retrieved_utc"]),
                                ["id", "retrieved_utc"])
    e = c.select("stock", "id", "created_utc", F.explode(F.sequence("start", F.coalesce("end", F.lit(last))))
                 .alias("day")).join(runs, "day")
    w = Window.partitionBy("stock", "day").orderBy(F.col("created_utc").desc(), F.col("id").asc())
    return e.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit).select("day", "stock", "id", "rank")


@pytest.mark.parametrize("limit", [3, 100])
def test_backfill_selection_equals_brute_force(spark, sf_small, limit):
    posts, wl = read_table(spark, sf_small, "posts"), read_table(spark, sf_small, "watchlist")
    got = M.backfill_selection(posts, wl, limit).select("day", "stock", "id", "rank")
    want = _brute_force(posts, wl, limit)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_backfill_uses_each_runs_version(spark):
    # a post edited after its first pull: the later run sees the later counts and text
    rows = [post("a", 1_600_000_000, "ZAPP good", ups=1, retrieved=ts(2020, 9, 14, 0, 5)),
            post("a", 1_600_000_000, "ZAPP good", "EDIT: more", ups=9, retrieved=ts(2020, 9, 15, 0, 5)),
            post("b", 1_600_050_000, "ZAPP bad", stickied=True, retrieved=ts(2020, 9, 14, 0, 6))]
    out = M.monitor_backfill(posts_df(spark, rows), watchlist_df(spark, ["ZAPP"]), lexicon_df(spark),
                             lemmas_df(spark), word_lists_df(spark)).collect()
    got = sorted((r["saved_dt_utc"].day, r["post_id"], r["upvote"], r["text_cleaned"]) for r in out)
    assert got == [(15, "a", 1, ""), (16, "a", 9, "edit more")]


def test_replace_is_a_version_switch_and_fail_mode(spark):
    base = tempfile.mkdtemp(prefix="store-")
    tables = store.TableStore(spark, base)
    tables.replace("t", spark.range(3))
    first = tables.read("t")
    tables.replace("t", spark.range(5))
    assert tables.read("t").count() == 5
    assert len([d for d in os.listdir(os.path.join(base, "t")) if d.startswith("v=")]) == 2
    tables.truncate("t", spark.range(1))
    assert tables.read("t").count() == 0 and tables.read("t").columns == ["id"]
    path = os.path.join(base, "staged")
    store.write(spark.range(2), path, "fail")
    with pytest.raises(Exception):
        store.write(spark.range(9), path, "fail")
    assert spark.read.parquet(path).count() == 2
    assert first.columns == ["id"]


def test_backfill_job_rerun_replaces_its_days(spark):
    rows = [post("a", 1_600_000_000, "ZAPP good", retrieved=ts(2020, 9, 14, 0, 5))]
    args = (posts_df(spark, rows), watchlist_df(spark, ["ZAPP"]), lexicon_df(spark), lemmas_df(spark),
            word_lists_df(spark))
    wh = J.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    J.run_backfill(wh, *args)
    assert J.run_backfill(wh, *args).count() == 1
    daily = J.refresh_daily_sentiment(wh, wh.read_history()).collect()
    assert [(r["ticker"], r["posts"]) for r in daily] == [("ZAPP", 1)]


def test_monitor_job_with_empty_watchlist_logs_and_goes_on(spark):
    rows = [post("a", 1_600_000_000, "ZAPP good", retrieved=ts(2020, 9, 14, 0, 5))]
    empty = spark.createDataFrame([], "ticker string, name string")
    wh = J.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    out = J.run_watchlist_monitor(wh, posts_df(spark, rows), empty, lexicon_df(spark), lemmas_df(spark),
                                  word_lists_df(spark))
    assert out.count() == 0 and out.columns[:2] == ["post_id", "created_utc"]
    assert wh.tables.read("staging").count() == 0


def test_backfill_empties_a_day_that_has_no_rows_any_more(spark):
    first = post("a", 1_600_000_000, "ZAPP good", retrieved=ts(2020, 9, 14, 0, 5))
    pinned = post("a", 1_600_000_000, "ZAPP good", stickied=True, retrieved=ts(2020, 9, 14, 0, 7))
    rest = (watchlist_df(spark, ["ZAPP"]), lexicon_df(spark), lemmas_df(spark), word_lists_df(spark))
    wh = J.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    assert J.run_backfill(wh, posts_df(spark, [first]), *rest).count() == 1
    assert J.run_backfill(wh, posts_df(spark, [first, pinned]), *rest).count() == 0


def test_runs_in_one_warehouse_return_their_own_rows(spark):
    rows = [post("a", 1_600_000_000, "ZAPP good", retrieved=ts(2020, 9, 14, 0, 5)),
            post("b", 1_600_000_100, "QUIX bad", retrieved=ts(2020, 9, 14, 0, 5)),
            post("b", 1_600_000_100, "QUIX bad", retrieved=ts(2020, 9, 14, 0, 5))]
    wh = J.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for ticker, found in (("ZAPP", "a"), ("QUIX", "b")):
        out = J.run_ticker_sentiment(wh, posts_df(spark, rows), lexicon_df(spark), lemmas_df(spark),
                                     word_lists_df(spark), ticker, 5)
        assert [r["post_id"] for r in out.collect()] == [found]
    daily = J.refresh_daily_sentiment(wh, wh.read_history()).collect()
    assert [(r["ticker"], r["posts"]) for r in daily] == [("QUIX", 1), ("ZAPP", 1)]
