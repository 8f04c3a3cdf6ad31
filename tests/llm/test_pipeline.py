"""The first stages of the corpus pipeline keep the columns they are given. All texts and labels are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_text_operators import prose


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    rng = random.Random(1)
    passage = prose(rng, 60)
    rows = [(i, f"{prose(rng, 40)} {'vilebrute' if i % 4 == 0 else 'mildsoul'} {prose(rng, 40)}", "mine", 0, i, "n") for i in range(400)]
    rows += [(400 + i, f"{passage} {prose(rng, 20)}", "mine", 0, i, "n") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Score string, n_chars int, n_words long, own_score string")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema and {r["Score"] for r in kept.collect()} == {"mine"}
    ids = {r["doc_id"] for r in kept.collect()}
    assert len(ids & set(range(0, 400, 4))) < 5 and len(ids) > 295

    cut = {r["doc_id"]: r for r in corpus_pipeline.cut_passages(spark, docs, str(tmp_path)).collect()}
    assert passage in cut[400]["text"] and passage not in cut[401]["text"]
    assert (cut[401]["n_words"], cut[401]["n_chars"]) == (1, len(cut[401]["text"])) and len(cut) == 402
