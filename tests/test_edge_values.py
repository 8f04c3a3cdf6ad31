"""Values that look valid at first sight, and tables that outlive a session's catalog."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import post, posts_df
from tickerpulse.operators.prices import parse_number
from tickerpulse.operators.quality import duplicate_pull_report
from tickerpulse.operators.sketches import approx_distinct_daily
from tickerpulse.sources.store import TableStore


@pytest.mark.parametrize("text", ["NaN", "Infinity", "1d", "0x1p3", "", "1,5"])
def test_other_spellings_are_not_numbers(spark, text):
    with pytest.raises(Exception, match="not a number"):
        spark.createDataFrame([(text,)], "t string").select(parse_number(F.col("t"))).collect()


def test_rows_a_fraction_of_a_millisecond_apart_are_no_copies(spark):
    at = dt.datetime(2022, 1, 2, tzinfo=dt.timezone.utc)
    rows = [post("a", 1_640_995_200, "t", retrieved=at + dt.timedelta(microseconds=m)) for m in (0, 100, 100)]
    assert duplicate_pull_report(posts_df(spark, rows)).first()["n_copies"] == 1


def test_few_posts_are_counted_exactly(spark):
    ids = spark.range(3_000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 300).cast("string").alias("ticker"),
                                    F.lit(dt.date(2022, 1, 1)).alias("post_date"))
    assert {r["est_posts"] for r in approx_distinct_daily(ids).collect()} == {10.0}


def test_tables_are_found_by_their_folder_alone(spark, tmp_path):
    TableStore(spark, str(tmp_path)).replace("t", spark.range(3))
    TableStore(spark, str(tmp_path)).replace("t", spark.range(5))
    (tmp_path / "t" / "v=0000000009-unfinished").mkdir()
    later = TableStore(spark.newSession(), str(tmp_path))
    assert later.exists("t") and later.read("t").count() == 5
    assert not later.exists("other")
