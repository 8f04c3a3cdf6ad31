"""Text expressions and normalisation."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import lemmas_df, word_lists_df
from tickerpulse.functions import text as tx
from tickerpulse.operators.tokens import normalize_columns, tokenize


def _one(spark, expr, *values, schema="a string, b string"):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("r")).first()["r"]


def test_strip_ticker_is_literal_and_case_exact(spark):
    assert _one(spark, tx.strip_ticker(F.col("a"), F.col("b")), "BYND vs ACME", "BYND") == " vs ACME"
    assert _one(spark, tx.strip_ticker(F.col("a"), F.col("b")), "ZED.B ZEDxB", "ZED.B") == " ZEDxB"
    assert _one(spark, tx.strip_ticker(F.col("a"), F.col("b")), "F Fantastic", "F") == " antastic"
    assert _one(spark, tx.strip_ticker(F.col("a"), F.col("b")), "zapp ZAPP", "ZAPP") == "zapp "


def test_strip_whole_word(spark):
    f = tx.strip_ticker_whole_word(F.col("a"), F.col("b"))
    assert _one(spark, f, "$ZAPP (ZAPP) ZAPP's ZAPPER FZAPP", "ZAPP") == "$ () 's ZAPPER FZAPP"
    assert _one(spark, f, "F Fantastic", "F") == " Fantastic"
    assert _one(spark, f, "TRX.B TRXxB", "TRX.B") == " TRXxB"


def test_collapse_newlines(spark):
    assert _one(spark, tx.collapse_newlines(F.col("a")), "a\n\nb\r\nc", None) == "a b\r c"
    assert _one(spark, tx.collapse_newlines(F.col("a")), None, None) is None


def test_tokenize_positions(spark):
    df = spark.createDataFrame([("p", "ZAPP's café $420.69 10x")], "id string, t string")
    got = [(r["pos"], r["token"]) for r in tokenize(df, ["id"], {"title": "t"}).orderBy("pos").collect()]
    assert got == [(1, "ZAPP"), (2, "s"), (3, "café"), (4, "420"), (5, "69"), (6, "10x")]


def test_normalize_examples(spark):
    texts = ["The shares fell 10x!", "rally rally", "the of 10", None, "Better LEFT I"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, t string")
    out = normalize_columns(df, {"c": "t"}, word_lists_df(spark), lemmas_df(spark))
    got = {r["id"]: r["c"] for r in out.collect()}
    assert got == {"0": "share fall", "1": "rally rally", "2": "", "3": None, "4": "good leave i"}
