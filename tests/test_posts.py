"""Post selection and staging operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import post, posts_df, ts
from tickerpulse.functions import times
from tickerpulse.operators import posts as P


def test_epoch_to_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([(1596326399.5,), (1596326400.0,)], "x double")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = df.select(times.epoch_to_timestamp(F.col("x")).alias("t")).select("t", F.to_date("t").alias("d")).collect()
        assert got[0]["t"] == dt.datetime(2020, 8, 1, 23, 59, 59, 500000)
        assert got[0]["d"] == dt.date(2020, 8, 1)
        assert got[1]["d"] == dt.date(2020, 8, 2)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_latest_versions_and_as_of(spark):
    rows = [post("a", 1_600_000_000, "v1", ups=1, retrieved=ts(2020, 9, 14)),
            post("a", 1_600_000_000, "v2", ups=5, retrieved=ts(2020, 9, 15)),
            post("a", 1_600_000_000, "v2", ups=5, retrieved=ts(2020, 9, 15)),
            post("b", 1_600_100_000, "late", retrieved=ts(2020, 9, 20))]
    df = posts_df(spark, rows)
    latest = {r["id"]: r["title"] for r in P.latest_post_versions(df).collect()}
    assert latest == {"a": "v2", "b": "late"}
    as_of = {r["id"]: r["title"] for r in P.latest_post_versions(df, ts(2020, 9, 14, 12)).collect()}
    assert as_of == {"a": "v1"}


def test_drop_stickied_treats_null_as_false_and_keeps_repeats(spark):
    rows = [post("a", 1, "x", stickied=True), post("b", 1, "y", stickied=None), post("b", 1, "y", stickied=None)]
    assert P.drop_stickied(posts_df(spark, rows)).count() == 2


def test_time_range_bounds_and_unknown_value(spark):
    as_of = ts(2021, 1, 31)
    base = int(as_of.timestamp())
    rows = [post("in", base - 3_599, "t"), post("edge", base - 3_600, "t"), post("now", base, "t"),
            post("future", base + 1, "t")]
    df = posts_df(spark, rows)
    assert sorted(r["id"] for r in P.within_time_range(df, "hour", as_of).collect()) == ["in", "now"]
    assert P.within_time_range(df, "all", as_of).count() == 4
    with pytest.raises(ValueError):
        P.within_time_range(df, "weekly", as_of)


def test_project_null_author_and_conform_types(spark):
    df = posts_df(spark, [post("a", 1_596_326_400, "t", author=None, subreddit=None)])
    row = P.conform(P.project_posts(df)).first()
    assert row["author_name"] is None and row["subreddit"] is None
    assert row["created_utc"] == dt.datetime(2020, 8, 2)


def test_conform_fails_on_counts_outside_int(spark):
    df = posts_df(spark, [post("a", 1, "t", ups=3_000_000_000)])
    with pytest.raises(Exception):
        P.conform(P.project_posts(df)).collect()
