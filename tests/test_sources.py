"""Payload JSON round trip and ISO time parsing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tickerpulse.functions import times
from tickerpulse.schemas import PRICE_BARS, names
from tickerpulse.sources.payloads import read_price_payloads, write_price_payloads
from tickerpulse.sources.tables import read_table


def test_payload_json_round_trip(spark, sf_small):
    bars = read_table(spark, sf_small, "price_bars").dropDuplicates(["payload_id", "bar_date"])
    path = os.path.join(tempfile.mkdtemp(prefix="payloads-"), "landed")
    write_price_payloads(bars, path)
    back = read_price_payloads(spark, path)
    assert back.columns == names(PRICE_BARS)
    cols = [c for c in names(PRICE_BARS) if c not in ("payload_id", "fetched_utc")]
    assert sorted(back.select(*cols).collect()) == sorted(bars.select(*cols).collect())
    assert back.select("payload_id").distinct().count() == bars.select("payload_id").distinct().count()


def test_parse_iso_timestamp(spark):
    df = spark.createDataFrame([("2021-03-04T10:22:01.512345+02:00",), ("2021-03-04T10:22:01",), ("nope",)],
                               "t string")
    got = [r[0] for r in df.select(times.parse_iso_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2021, 3, 4, 8, 22, 1, 512345), dt.datetime(2021, 3, 4, 10, 22, 1), None]
