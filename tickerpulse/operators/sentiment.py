"""Rule-based title sentiment from a valence lexicon (after Hutto and Gilbert, 2014).

A title is scored inside its own row. Its tokens are an array, looked up in one small
table of word attributes (valence, booster weight, negator flag); the context rules run
as higher-order array functions.

Rules, per token with valence v != 0:

1. Tokens: split on white space; strip leading and trailing ASCII punctuation when at
   least two characters remain; drop one-character tokens.
2. Capitals: when some but not all tokens are all-caps, an all-caps token gains
   sign(v) * CAPS_BOOST.
3. Context: for each of the 3 preceding tokens that are not in the lexicon, nearest
   first with weights 1, 0.95, 0.9: a booster of weight b adds sign(v) * b * w (b
   becomes |b| + CAPS_BOOST when the booster itself is all-caps under rule 2); a
   negator (listed, or containing "n't") multiplies v by NEGATION.
4. Contrast: valences before the first "but" are halved, those after it are scaled by
   1.5.
5. Punctuation: e = 0.292 * min(#!, 4), plus 0.18 * #? for two or three question
   marks, or 0.96 for more.
6. s = sum(v) + sign(sum(v)) * e, compound = s / sqrt(s^2 + 15) (4 places).
7. P = sum(v + 1) over positive, N = sum(1 - v) over negative, Z = zero count; e goes
   to the larger of P and N (neither on a tie); pos, neg, neut = P, N, Z over their
   total (3 places). No tokens give zeros; a null title gives nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions import text as tx
from tickerpulse.functions.numeric import round_half_away
from tickerpulse.operators.dims import booster_weights, look_up_words, word_list

# Scoring constants of the method (Hutto and Gilbert, 2014).
CAPS_BOOST = 0.733
NEGATION = -0.74
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MAX = 0.96
ALPHA = 15.0
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)

SCORE_COLUMNS = ["neg", "neut", "pos", "compound"]


def lexicon_build(lexicon: DataFrame) -> DataFrame:
    """One valence per lower-cased token (the mean of its rows), with ``n_rows``."""
    return (lexicon.where(F.col("token").isNotNull())
            .groupBy(F.lower("token").alias("token"))
            .agg(F.avg("valence").alias("valence"), F.count(F.lit(1)).alias("n_rows")))


def word_attributes(lexicon_table: DataFrame, word_lists: DataFrame) -> DataFrame:
    """One row per word with ``valence`` (lexicon), ``boost`` and ``negator``."""
    lex = lexicon_table.select(F.col("token").alias("word"), "valence")
    boost = booster_weights(word_lists).withColumnRenamed("weight", "boost")
    neg = word_list(word_lists, "negator").withColumn("negator", F.lit(True))
    return (lex.join(boost, "word", "full_outer").join(neg, "word", "full_outer")
            .select("word", "valence", "boost", F.coalesce("negator", F.lit(False)).alias("negator")))


def title_tokens(title: Column) -> Column:
    """Scoring tokens of a title (rule 1)."""
    raw = F.split(title, tx.WHITESPACE)

    def strip(t: Column) -> Column:
        s = F.regexp_replace(t, F.lit(tx.OUTER_PUNCT), F.lit(""))
        return F.when(F.length(s) >= 2, s).otherwise(t)

    return F.filter(F.transform(raw, strip), lambda t: F.length(t) > 1)


def _valence(arr: Column, cap_diff: Column, but_pos: Column) -> Column:
    """Per-token final valences of an ordered token-attribute array (rules 2-4)."""
    def one(x: Column, i: Column) -> Column:
        v0 = F.coalesce(x["valence"], F.lit(0.0))
        v1 = v0 + F.when(x["caps"] & cap_diff, F.signum(v0) * F.lit(CAPS_BOOST)).otherwise(F.lit(0.0))

        def step(acc: Column, d: Column) -> Column:
            y = F.try_element_at(arr, i - d + F.lit(1))
            w = F.when(d == 1, F.lit(DISTANCE_WEIGHTS[0])).when(d == 2, F.lit(DISTANCE_WEIGHTS[1])) \
                .otherwise(F.lit(DISTANCE_WEIGHTS[2]))
            b = F.when(y["caps"] & cap_diff, F.abs(y["boost"]) + F.lit(CAPS_BOOST)).otherwise(y["boost"])
            boosted = acc + F.when(y["boost"].isNotNull(), F.signum(acc) * b * w).otherwise(F.lit(0.0))
            negated = F.when(y["negator"], boosted * F.lit(NEGATION)).otherwise(boosted)
            applies = (i - d >= 0) & y["valence"].isNull()
            return F.when(applies, negated).otherwise(acc)

        v2 = F.aggregate(F.sequence(F.lit(1), F.lit(3)), v1, step)
        k = i + F.lit(1)
        v3 = (F.when((but_pos > 0) & (k < but_pos), v2 * F.lit(BUT_BEFORE))
              .when((but_pos > 0) & (k > but_pos), v2 * F.lit(BUT_AFTER))
              .otherwise(v2))
        return F.when(v0 == 0, F.lit(0.0)).otherwise(v3)

    return F.transform(arr, one)


ATTR_TYPE = "struct<valence:double,boost:double,negator:boolean,caps:boolean,is_but:boolean>"


def _score_frame(rows: DataFrame, col: str) -> DataFrame:
    """``rows`` with the scores of ``col``, whose token attributes are the array ``_arr``; each intermediate is
    its own projection so no array expression is evaluated twice."""
    keep = [c for c in rows.columns if c != "_arr"]
    arr = F.col("_arr")
    step1 = rows.select(
        *keep, "_arr", F.size(arr).alias("_n"),
        (F.exists(arr, lambda x: x["caps"]) & F.exists(arr, lambda x: ~x["caps"])).alias("_cap_diff"),
        F.array_position(F.transform(arr, lambda x: x["is_but"]), True).alias("_but_pos"),
        tx.count_char(F.col(col), "!").alias("_n_excl"),
        tx.count_char(F.col(col), "?").alias("_n_q"))
    n_q = F.col("_n_q")
    e = (F.lit(EXCLAMATION_STEP) * F.least(F.col("_n_excl"), F.lit(EXCLAMATION_MAX)).cast("double")
         + F.when((n_q >= 2) & (n_q <= 3), F.lit(QUESTION_STEP) * n_q.cast("double"))
         .when(n_q > 3, F.lit(QUESTION_MAX)).otherwise(F.lit(0.0)))
    step2 = step1.select(*keep, "_n", _valence(arr, F.col("_cap_diff"), F.col("_but_pos")).alias("_vals"), e.alias("_e"))
    vals = F.col("_vals")
    step3 = step2.select(
        *keep, "_n", "_e",
        F.aggregate(vals, F.lit(0.0), lambda a, x: a + x).alias("_total_v"),
        F.aggregate(vals, F.lit(0.0), lambda a, x: a + F.when(x > 0, x + F.lit(1.0)).otherwise(F.lit(0.0))).alias("_p"),
        F.aggregate(vals, F.lit(0.0), lambda a, x: a + F.when(x < 0, F.lit(1.0) - x).otherwise(F.lit(0.0))).alias("_q"),
        F.size(F.filter(vals, lambda x: x == 0)).cast("double").alias("_z"))
    tv, e_c, p, q = F.col("_total_v"), F.col("_e"), F.col("_p"), F.col("_q")
    step4 = step3.select(
        *keep, "_n", "_z",
        F.when(tv > 0, tv + e_c).when(tv < 0, tv - e_c).otherwise(tv).alias("_s"),
        (p + F.when(p > q, e_c).otherwise(F.lit(0.0))).alias("_p2"),
        (q + F.when(q > p, e_c).otherwise(F.lit(0.0))).alias("_q2"))
    s_c = F.col("_s")
    step5 = step4.select(*keep, "_n", "_z", "_p2", "_q2", (s_c / F.sqrt(s_c * s_c + F.lit(ALPHA))).alias("_c"),
                         (F.col("_p2") + F.col("_q2") + F.col("_z")).alias("_total"))
    missing, empty = F.col(col).isNull(), F.col("_n") == 0

    def share(x: Column, places: int) -> Column:
        return F.when(missing, F.lit(None)).when(empty, F.lit(0.0)).otherwise(round_half_away(x, places))

    return step5.select(*keep, share(F.col("_q2") / F.col("_total"), 3).alias("neg"),
                        share(F.col("_z") / F.col("_total"), 3).alias("neut"),
                        share(F.col("_p2") / F.col("_total"), 3).alias("pos"),
                        share(F.col("_c"), 4).alias("compound"))


def score_texts(texts: DataFrame, lexicon_table: DataFrame, word_lists: DataFrame,
                col: str = "title") -> DataFrame:
    """Scores of each distinct non-null value of ``col``: ``col, neg, neut, pos, compound``.

    ``lexicon_table`` is the output of :func:`lexicon_build`.
    """
    distinct = texts.select(col).where(F.col(col).isNotNull()).distinct()
    return add_scores(distinct, lexicon_table, word_lists, col)


def score_titles(posts: DataFrame, lexicon: DataFrame, word_lists: DataFrame) -> DataFrame:
    """One row per distinct post title with its four scores, from the raw lexicon."""
    return score_texts(posts, lexicon_build(lexicon), word_lists, "title")


def add_scores(df: DataFrame, lexicon_table: DataFrame, word_lists: DataFrame,
               col: str = "title") -> DataFrame:
    """``df`` plus ``neg, neut, pos, compound`` of its raw ``col``; row count unchanged."""
    def attributes(token: Column, found: Column) -> Column:
        word = F.lower(token)
        return F.struct(found["valence"], found["boost"], F.coalesce(found["negator"], F.lit(False)) | word.contains("n't"),
                        tx.is_all_caps(token), word == F.lit("but")).cast(ATTR_TYPE)

    split = df.withColumn("_tokens", title_tokens(F.coalesce(col, F.lit("")))).withColumn("_lower", F.transform("_tokens", F.lower))
    found = look_up_words(split, {"_found": "_lower"}, word_attributes(lexicon_table, word_lists))
    return _score_frame(found.select(*df.columns, F.zip_with("_tokens", "_found", attributes).alias("_arr")), col)
