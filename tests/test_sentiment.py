"""Title scoring: worked examples, a plain-Python oracle, and score laws."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import vader_rules
from tickerpulse.operators.sentiment import add_scores, lexicon_build, score_texts

# Invented valences for testing; not a published lexicon.
LEXICON = [("good", 2.0), ("great", 3.0), ("fantastic", 2.5), ("best", 3.0), ("rally", 1.5),
           (":)", 2.0), ("bad", -2.5), ("terrible", -3.0), ("fell", -1.0), ("Moon", 2.0), ("moon", 1.0)]
WORDS = [("booster", "very", 0.293), ("booster", "slightly", -0.293), ("negator", "not", None),
         ("negator", "never", None), ("stop", "the", None)]

EXPECTED = {
    "BYND is good": (0.0, 0.4, 0.6, 0.4588),
    "BYND is very good": (0.0, 0.477, 0.523, 0.5095),
    "BYND is not good": (0.453, 0.547, 0.0, -0.3570),
    "BYND is GREAT today": (0.0, 0.388, 0.612, 0.6940),
    "BYND looks terrible!!": (0.696, 0.304, 0.0, -0.6792),
    "BYND was good but now bad": (0.442, 0.372, 0.186, -0.5789),
    "BYND Fantastic rally :)": (0.0, 0.1, 0.9, 0.8402),
    "BYND is slightly bad??": (0.543, 0.457, 0.0, -0.5525),
    "BYND reports earnings": (0.0, 1.0, 0.0, 0.0),
    "F": (0.0, 0.0, 0.0, 0.0),
}


@pytest.fixture(scope="module")
def tables(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double") \
        .withColumn("std_dev", F.lit(0.0)).withColumn("ratings", F.array().cast("array<int>"))
    words = spark.createDataFrame(WORDS, "list string, word string, weight double")
    return lexicon_build(lex), words


def _python_tables():
    sums, counts = {}, {}
    for tok, v in LEXICON:
        k = tok.lower()
        sums[k] = sums.get(k, 0.0) + v
        counts[k] = counts.get(k, 0) + 1
    lex = {k: sums[k] / counts[k] for k in sums}
    boosters = {w: b for lst, w, b in WORDS if lst == "booster"}
    negators = {w for lst, w, _ in WORDS if lst == "negator"}
    return lex, boosters, negators


def _score(spark, tables, titles):
    lex, words = tables
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    rows = score_texts(df, lex, words).collect()
    return {r["title"]: (r["neg"], r["neut"], r["pos"], r["compound"]) for r in rows}


def test_worked_examples(spark, tables):
    got = _score(spark, tables, list(EXPECTED))
    for title, want in EXPECTED.items():
        assert got[title] == pytest.approx(want, abs=1e-9), title


def test_null_title_gives_nulls_and_rows_kept(spark, tables):
    lex, words = tables
    df = spark.createDataFrame([("BYND is good",), (None,), ("BYND is good",)], "title string")
    out = add_scores(df, lex, words).collect()
    assert len(out) == 3
    assert [r["neg"] for r in out if r["title"] is None] == [None]


def test_lexicon_merges_case_and_repeats(spark, tables):
    lex, _ = tables
    row = lex.where("token = 'moon'").first()
    assert row["valence"] == pytest.approx(1.5) and row["n_rows"] == 2


# Made-up title fragments for the property tests.
WORD_POOL = ["good", "GOOD", "bad", "BAD", "terrible", "very", "VERY", "slightly", "not", "isn't", "never",
             "but", "BUT", "rally", ":)", "moon", "Moon", "zapp", "ZAPP", "$ZAPP", "the", "a", "!!", "??", "?",
             "good!", "bad...", "x", "10x", "café", "no way"]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(WORD_POOL), min_size=0, max_size=9).map(" ".join),
                min_size=1, max_size=25))
def test_matches_plain_python_rules(spark, tables, titles):
    lex, boosters, negators = _python_tables()
    got = _score(spark, tables, titles)
    for t in set(titles):
        want = vader_rules.score(t, lex, boosters, negators)
        assert got[t] == pytest.approx(want, abs=1e-12), t
        neg, neut, pos, compound = got[t]
        assert -1.0 <= compound <= 1.0
        if neg + neut + pos > 0:
            assert abs(neg + neut + pos - 1.0) <= 0.0015
