"""The tagger against every possible tagging, and on titles it hasn't seen."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import lemmas_df, word_lists_df
from tickerpulse.operators import tagger
from tickerpulse.sources.tables import read_table


def test_best_tags_equal_the_best_of_all_taggings():
    rng = np.random.default_rng(1)
    model = tagger.TagModel(["A", "B", "C"], rng.normal(size=3), rng.normal(size=(3, 3)), {w: rng.normal(size=3) for w in "xyz"},
                            {"e": rng.normal(size=3)})
    sentences = [([], []), *(([*rng.choice(list("xyzu"), n)], ["e"] * n) for n in (1, 5, 2, 6, 4))]
    for (words, _), got in zip(sentences, tagger.best_tags(model, sentences)):
        def score(tags):
            says = sum(model.words.get(w, model.endings["e"])[t] for w, t in zip(words, tags))
            return says + sum(model.first[t] for t in tags[:1]) + sum(model.follow[a, b] for a, b in itertools.pairwise(tags))
        best = max(itertools.product(range(3), repeat=len(words)), key=score)
        assert got == [model.tags[t] for t in best]
    assert tagger.best_tags(model, []) == []


def test_context_beats_the_most_frequent_tag(spark, sf_mid):
    tagged = read_table(spark, sf_mid, "tagged_tokens").dropDuplicates(["post_id", "position"])
    unseen = F.crc32(F.col("post_id").cast("binary")) % 5 == 0
    known, held = tagged.where(~unseen), tagged.where(unseen)
    item = F.struct("position", "token", "pos")
    sentences = held.groupBy("post_id").agg(F.array_sort(F.collect_list(item)).alias("items")).select(
        F.col("items.token").alias("tokens"), F.col("items.pos").alias("right"))
    rows = tagger.tag_sentences(sentences, tagger.learn_tags(known)).collect()
    accuracy = np.mean([a == b for r in rows for a, b in zip(r["tags"], r["right"], strict=True)])
    usual = known.groupBy(F.lower("token").alias("word")).agg(F.mode("pos", True).alias("usual"))
    plain = held.withColumn("word", F.lower("token")).join(usual, "word", "left").agg(
        F.avg((F.coalesce("usual", F.lit("PROPN")) == F.col("pos")).cast("int"))).first()[0]
    assert accuracy > plain, (accuracy, plain)


def test_lemmas_and_stop_words_follow_the_part_of_speech(spark):
    # Sentences made up for the test.
    said = ["they/PRON left/VERB now/ADV", "the/DET left/ADJ rally/NOUN", "we/PRON left/VERB now/ADV", "a/DET left/ADJ hand/NOUN",
            "the/DET now/NOUN matters/VERB", "do/AUX n't/PART sell/VERB", "$/SYM ZAPP/PROPN fell/VERB"]
    rows = [(str(i), j + 1, *x.split("/")) for i, s in enumerate(said) for j, x in enumerate(s.split())] * 2
    model = tagger.learn_tags(spark.createDataFrame(rows, "post_id string, position long, token string, pos string"))
    titles = spark.createDataFrame([("a", "They left now"), ("b", "the left rally!!"), ("c", "the now matters"), ("d", "Don't $ZAPP"), ("e", None), ("f", "")],
                                   "id string, title string")
    found = tagger.contextual_terms(titles, model, lemmas_df(spark), word_lists_df(spark)).orderBy("id", "position").collect()
    terms = {k: [(r["token"], r["term"]) for r in g] for k, g in itertools.groupby(found, lambda r: r["id"])}
    assert terms == {"a": [("They", "they"), ("left", "leave"), ("now", None)], "b": [("the", None), ("left", "left"), ("rally", "rally"), ("!!", None)],
                     "c": [("the", None), ("now", "now"), ("matters", "matters")], "d": [("Do", "do"), ("n't", None), ("$", None), ("ZAPP", "zapp")]}
