"""Trigger validation, run-id parsing and quality reports."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import post, posts_df, ts
from tickerpulse.operators import quality as Q

T0 = dt.datetime(2021, 3, 4, 10, 22, 1, 512345, tzinfo=dt.timezone.utc)

# Made-up trigger confs, including deliberately broken ones.
CONFS = {
    "ok": '{"ticker": " ZAPP ", "limit": 100}',
    "ok_opts": '{"ticker": "hope", "limit": 5, "sort_method": "top", "time_range": "week", "time_filter": "x"}',
    "null": None,
    "trunc": '{"ticker": "VOLT", "limit": 100, "sor',
    "array": '[1, 2]',
    "more_keys": '{"ticker": "Z", "limit": 1}, "x": 2',
    "blank": '{"ticker": "  ", "limit": 3}',
    "num_ticker": '{"ticker": 5, "limit": 3}',
    "str_limit": '{"ticker": "Z", "limit": "100"}',
    "frac": '{"ticker": "Z", "limit": 2.5}',
    "zero": '{"ticker": "Z", "limit": 0}',
    "nolimit": '{"ticker": "Z"}',
    "nulllimit": '{"ticker": "Z", "limit": null}',
    "big": '{"ticker": "Z", "limit": 5000}',
    "sort": '{"ticker": "Z", "limit": 1, "sort_method": "NEW"}',
    "sortnull": '{"ticker": "Z", "limit": 1, "sort_method": null}',
    "range": '{"ticker": "Z", "limit": 1, "time_range": "ALL"}',
}
EXPECTED = {"ok": None, "ok_opts": None, "null": "no_conf", "trunc": "bad_json", "array": "bad_json",
            "more_keys": "bad_json",
            "blank": "no_ticker", "num_ticker": "no_ticker", "str_limit": "bad_limit", "frac": "bad_limit",
            "zero": "bad_limit", "nolimit": "bad_limit", "nulllimit": "bad_limit", "big": None,
            "sort": "bad_sort_method", "sortnull": "bad_sort_method", "range": "bad_time_range"}


def test_check_not_empty(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert Q.check_not_empty(empty).first()["passed"] is False
    with pytest.raises(Q.QualityCheckFailed):
        Q.check_not_empty(empty, on_failure="raise")
    row = Q.check_not_empty(spark.createDataFrame([(1, "x")], "a int, b string")).first()
    assert (row["n_rows"], row["n_cols"], row["passed"]) == (1, 2, True)


def test_duplicate_and_late_reports(spark):
    rows = [post("a", 1_600_000_000, "t", ups=1, retrieved=ts(2020, 9, 14)),
            post("a", 1_600_000_000, "t", ups=1, retrieved=ts(2020, 9, 14)),
            post("a", 1_600_000_000, "t", "EDIT: more", ups=7, retrieved=ts(2020, 9, 15)),
            post("b", 1_500_000_000, "old", retrieved=ts(2020, 9, 15))]
    rep = {r["id"]: r for r in Q.duplicate_pull_report(posts_df(spark, rows)).collect()}
    a = rep["a"]
    assert (a["n_rows"], a["n_copies"], a["n_pulls"], a["ups_first"], a["ups_last"], a["changed"]) == \
        (3, 1, 2, 1, 7, True)
    assert rep["b"]["changed"] is False
    late = [r["id"] for r in Q.late_landing_report(posts_df(spark, rows)).collect()]
    assert late == ["b"]


def test_landing_validation_rules(spark):
    rows = [post("ok", 1, "t", author=None, selftext=None), post("nan", float("nan"), "t", retrieved=ts(2021, 1, 1)),
            post("future", 2_000_000_000, "t", retrieved=ts(2021, 1, 1)), post("big", 1, "t", ups=3_000_000_000),
            post(None, 1, "t")]
    good, bad = Q.split_posts(posts_df(spark, rows))
    assert [r["id"] for r in good.collect()] == ["ok"]
    assert {r["id"]: r["reason"] for r in bad.collect()} == {
        "nan": "bad_time", "future": "bad_time", "big": "count_too_large", None: "missing_field"}
