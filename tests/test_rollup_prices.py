"""Rollups, price parsing and merging."""

from __future__ import annotations

import datetime as dt

import pytest

from tickerpulse.operators import prices as PR
from tickerpulse.schemas import SCORED


def _hist(spark, rows):
    base = {"title": "t", "text": "", "subreddit": "s", "permalink": "p", "author_name": "u",
            "title_cleaned": "", "text_cleaned": "", "neut": 0.0}
    full = []
    for r in rows:
        d = dict(base, **r)
        full.append(tuple(d.get(f.name) for f in SCORED.fields))
    return spark.createDataFrame(full, SCORED)


BARS = "payload_id bigint, symbol string, fetched_utc timestamp, bar_date string, open string, high string, " \
       "low string, close string, adjusted_close string, volume string, dividend_amount string, " \
       "split_coefficient string"


def _bar(pid, sym, fetched, day, close="10.0000", volume="100", div="0.0000", split="1.0"):
    return (pid, sym, fetched, day, "9.5000", "11.0000", "9.0000", close, close, volume, div, split)


def test_parse_volume_and_bad_number(spark):
    t = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    ok = spark.createDataFrame([_bar(1, "Z", t, "2021-12-31", volume="3000000000.0")], BARS)
    assert PR.parse_bars(ok).first()["volume"] == 3_000_000_000
    bad = spark.createDataFrame([_bar(1, "Z", t, "2021-12-31", close="n/a")], BARS)
    with pytest.raises(Exception):
        PR.parse_bars(bad).collect()


def test_upsert_latest_fetch_wins_and_is_idempotent(spark):
    t1 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2022, 1, 2, tzinfo=dt.timezone.utc)
    a = spark.createDataFrame([_bar(1, "Z", t1, "2021-12-30", close="10.0000"),
                               _bar(1, "Z", t1, "2021-12-31", close="11.0000")], BARS)
    b = spark.createDataFrame([_bar(2, "Z", t2, "2021-12-31", close="12.0000")], BARS)
    once = PR.upsert_prices(PR.parse_bars(a.unionByName(b)))
    stepwise = PR.upsert_prices(PR.parse_bars(a), PR.upsert_prices(PR.parse_bars(b)))
    twice = PR.upsert_prices(PR.parse_bars(b), stepwise)
    def key(df):
        return sorted((r["trade_date"], r["close"], r["payload_id"]) for r in df.collect())

    assert key(once) == key(stepwise) == key(twice)
    assert key(once)[-1] == (dt.date(2021, 12, 31), 12.0, 2)


def test_refresh_takes_latest_payload_and_reports_missing(spark):
    t1 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2022, 2, 1, tzinfo=dt.timezone.utc)
    bars = spark.createDataFrame([_bar(1, "Z", t1, "2021-12-30"), _bar(2, "Z", t2, "2022-01-28"),
                                  _bar(2, "Z", t2, "2022-01-28"), _bar(3, "OFFL", t2, "2022-01-28")], BARS)
    wl = spark.createDataFrame([("Z", "z"), ("XNIL", None)], "ticker string, name string")
    got = [(r["ticker"], r["trade_date"]) for r in PR.refresh_prices(bars, wl).collect()]
    assert got == [("Z", dt.date(2022, 1, 28))]
    assert [r["ticker"] for r in PR.tickers_without_prices(wl, bars).collect()] == ["XNIL"]
