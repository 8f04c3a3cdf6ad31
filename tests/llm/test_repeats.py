"""Removal of repeated passages and strings, against plain searches. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tickerpulse.llm import repeats
from tickerpulse.llm.long_matches import remove_long_matches
from tickerpulse.llm.substrings import remove_copied_passages

SCHEMA = "doc_id long, text string, anchor string, n_removed string"


def corpus(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    words = [f"w{i}é" for i in range(300)]
    passage = [rng.choice(words) for _ in range(40)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t "), (3, "ab" * 90), (4, "x " * 70)]
    for i in range(5, 60):
        own = [rng.choice(words) for _ in range(rng.randint(0, 60))]
        if i % 3 == 0:
            at, a = rng.randint(0, len(own)), rng.randint(0, 12)
            own[at:at] = passage[a:rng.randint(a, 40)]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(own)))
    return [*rows, (60, rows[20][1]), (61, rows[21][1])]


def frame(spark, rows):
    return spark.createDataFrame([(d, t, "kept", "replaced") for d, t in rows], SCHEMA)


@pytest.mark.parametrize(("group", "shares"), [(1, 1_000), (100, 1), (100, 150)])
def test_copied_passages_equal_a_plain_search(spark, monkeypatch, group, shares):
    monkeypatch.setattr(repeats, "GROUP", group)
    monkeypatch.setattr(repeats, "SHARES", shares)
    rows, length = corpus(1), 12
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first: dict[tuple, int] = {}
    for d, w in sorted(words.items()):
        for i in range(len(w) - length + 1):
            first.setdefault(tuple(w[i:i + length]), d)
    got = {r["doc_id"]: r for r in remove_copied_passages(frame(spark, rows), length).collect()}
    assert len(got) == len(rows)
    for d, t in rows:
        gone = set()
        for i in range(len(words[d]) - length + 1):
            if first[tuple(words[d][i:i + length])] < d:
                gone.update(range(i, i + length))
        kept = [w for i, w in enumerate(words[d]) if i not in gone]
        assert (got[d]["n_words"], got[d]["n_removed"]) == (len(words[d]), len(gone))
        assert re.findall(r"[^\x20\x09-\x0D]+", got[d]["text"] or "") == kept
        assert got[d]["anchor"] == "kept"
        if not gone:
            assert got[d]["text"] == t


@pytest.mark.parametrize(("group", "shares"), [(1, 1_000), (100, 1), (100, 150)])
def test_long_matches_equal_a_plain_search(spark, monkeypatch, group, shares):
    monkeypatch.setattr(repeats, "GROUP", group)
    monkeypatch.setattr(repeats, "SHARES", shares)
    rows, length = corpus(2), 70
    data = {d: (t or "").encode() for d, t in rows}
    count = Counter(b[i:i + length] for b in data.values() for i in range(len(b) - length + 1))
    got = {r["doc_id"]: r for r in remove_long_matches(frame(spark, rows), length).collect()}
    assert len(got) == len(rows)
    for d, b in data.items():
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if count[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        assert got[d]["kept"] == bytes(x for x, g in zip(b, gone) if not g)
        assert got[d]["n_spans"] == sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        assert got[d]["n_removed"] == sum(gone)


def test_texts_that_share_less_than_a_passage_stay(spark):
    # Made-up texts that share 45 words, so anchors repeat and no passage of 50 words does.
    shared = " ".join(f"s{i}" for i in range(45))
    rows = [(i, f"a{i} b{i} c{i} d{i} e{i} f{i} {shared} g{i} h{i} j{i} k{i} l{i} m{i}") for i in range(6)]
    got = remove_copied_passages(frame(spark, rows)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == rows


def test_common_anchor_is_split_without_a_row_for_each_window(spark):
    # Made-up strings around one anchor: 90 bytes that all share, between bytes of their own.
    rng = random.Random(5)
    what = repeats.Windows(words=False, length=80, anchor=8, earlier=False)
    shared = bytes(rng.randrange(256) for _ in range(90))
    rows = []
    for i in range(40):
        text = bytes(rng.randrange(256) for _ in range(59)) + bytes([i]) + shared + bytes([i] * 60)
        rows.append((1, i, i, 1, 40, 60 + 40, text))
    contexts = spark.createDataFrame(rows, repeats.CONTEXT)
    pieces = contexts.mapInArrow(repeats._cut_pieces(what, 10), repeats.PIECE)
    windows = len(rows) * (210 - 80 + 1)
    assert pieces.count() <= windows / 8
    assert pieces.agg({"size": "sum"}).first()[0] == windows
    assert [r["count"] for r in pieces.groupBy("part").count().where("count > 1").collect()] == [40, 40]


def test_no_rows(spark):
    assert remove_copied_passages(frame(spark, [])).count() == 0
    assert remove_long_matches(frame(spark, [])).count() == 0
