"""The direction forecast: honest in time, usable again from its folder, and better than nothing."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tickerpulse.operators import forecast
from tickerpulse.plans import catalog

SPLIT = dt.date(2021, 3, 1)


@pytest.fixture(scope="module")
def made(spark):
    """Sessions made up for the tests, in which good mood often comes before a rise."""
    rng, days = random.Random(1), [dt.date(2021, 1, 4) + dt.timedelta(d) for d in range(90)]
    rows = []
    for day in days:
        for ticker in "ABCD":
            mood = rng.uniform(-1, 1)
            rows.append((ticker, day, rng.randint(1, 9), mood, 0.01 * (1 if rng.random() < 0.5 + 0.4 * mood else -1)))
    sessions = spark.createDataFrame(rows, "ticker string, trade_date date, posts long, compound double, next_ret double")
    return sessions, spark.createDataFrame([(d,) for d in days], "trade_date date")


def _forecasts(made, tmp_path, change=None):
    sessions, days = made
    if change is not None:
        sessions = sessions.withColumn("next_ret", change)
    rows = forecast.session_features(sessions, sessions.select("ticker", "trade_date", "next_ret"), days)
    path = forecast.learn_direction(rows, SPLIT, str(tmp_path))
    found = forecast.forecast_direction(rows.where(F.col("trade_date") >= F.lit(SPLIT)), path)
    return {(r["ticker"], r["trade_date"]): (r["up"], r["p_up"]) for r in found.collect()}


def _loss(found) -> float:
    return -sum(math.log(p if up else 1 - p) for up, p in found.values()) / len(found)


def test_learns_and_never_looks_ahead(made, tmp_path):
    found = _forecasts(made, tmp_path / "a")
    assert _loss(found) < 0.67
    day = dt.date(2021, 3, 10)
    turned = _forecasts(made, tmp_path / "b", F.expr(f"if(trade_date >= '{day}', -next_ret, next_ret)"))
    assert all(turned[k][1] == p for k, (_, p) in found.items() if k[1] <= day)
    assert any(turned[k][0] != up for k, (up, _) in found.items())


def test_one_kind_of_outcome_gives_even_chances(made, tmp_path):
    assert {p for _, p in _forecasts(made, tmp_path / "c", F.lit(0.1)).values()} == {0.5}


def test_forecast_on_landed_tables(spark, sf_mid):
    found = catalog.q_return_direction_forecast(spark, sf_mid).collect()
    assert found and all(0 < r["p_up"] < 1 and r["trade_date"] >= dt.date(2022, 1, 1) for r in found)
    assert _loss({i: (r["up"], r["p_up"]) for i, r in enumerate(found)}) <= 0.75
