"""Streams give the batch result however input is split, replayed or restarted."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import lemmas_df, lexicon_df, post, posts_df, ts, watchlist_df, word_lists_df
from tickerpulse.schemas import  names
from tickerpulse.sources.tables import read_table
from tickerpulse.streaming.monitor import MonitorStream, landing_date


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landed(spark, sf_small):
    """Posts of the small tables split into landing files: odd days, then even days,
    with one day split over both phases and one file landing twice."""
    posts = read_table(spark, sf_small, "posts")
    days = sorted(r[0] for r in posts.select(landing_date().alias("d")).distinct().collect())
    base = tempfile.mkdtemp(prefix="landing-")
    phase1, phase2 = os.path.join(base, "p1"), os.path.join(base, "p2")
    split_day = days[len(days) // 2]
    with_day = posts.withColumn("_d", landing_date())
    first = with_day.where((F.dayofmonth("_d") % 2 == 1) & (F.col("_d") != split_day))
    second = with_day.where((F.dayofmonth("_d") % 2 == 0) & (F.col("_d") != split_day))
    split = with_day.where(F.col("_d") == split_day)
    first.drop("_d").repartition(6).write.parquet(phase1)
    split.drop("_d").where(F.col("id") < "m").write.mode("append").parquet(phase1)
    second.drop("_d").repartition(6).write.parquet(phase2)
    split.drop("_d").where(F.col("id") >= "m").write.mode("append").parquet(phase2)
    split.drop("_d").where(F.col("id") >= "m").write.mode("append").parquet(phase2)  # the same rows landing twice
    return posts, base, phase1, phase2


def _feed(spark, folder, sources):
    """Copy landing files into ``folder`` (as a loader would) and return it."""
    os.makedirs(folder, exist_ok=True)
    for src in sources:
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                dst = os.path.join(folder, f"{os.path.basename(src)}-{name}")
                with open(os.path.join(src, name), "rb") as a, open(dst, "wb") as b:
                    b.write(a.read())
    return folder


def test_a_post_pinned_in_a_later_batch_of_its_day_goes(spark):
    job = MonitorStream(spark, tempfile.mkdtemp(prefix="monitor-"), watchlist_df(spark, ["ZAPP"]), lexicon_df(spark),
                        lemmas_df(spark), word_lists_df(spark))
    job.handle(posts_df(spark, [post("a", 1_600_000_000, "ZAPP good", retrieved=ts(2020, 9, 14, 0, 5))]), 0)
    assert job.read_history().count() == 1
    job.handle(posts_df(spark, [post("a", 1_600_000_000, "ZAPP good", stickied=True,
                                     retrieved=ts(2020, 9, 14, 0, 7))]), 1)
    assert job.read_history().count() == 0
