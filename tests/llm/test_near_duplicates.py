"""Near duplicates against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

from tests.llm.test_text_operators import odd_rows, prose, texts
from tickerpulse.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes


def similar(a: list[str], b: list[str]) -> bool:
    """Whether enough words match in order, by the plain table."""
    row = [0] * (len(b) + 1)
    for w in a:
        new = [0]
        for j, v in enumerate(b):
            new.append(row[j] + 1 if w == v else max(row[j + 1], new[-1]))
        row = new
    return row[-1] >= 0.8 * (len(a) + len(b) - row[-1])


def edited(rng: random.Random, words: list[str], share: float) -> list[str]:
    out = []
    for w in words:
        kind = rng.random() / share
        out += [] if kind < 0.3 else [w, "more"] if kind < 0.6 else ["other"] if kind < 1 else [w]
    return out


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(21)
    rows = []
    for i in range(0, 240, 4):
        base = prose(rng, rng.randint(40, 150)).split()
        rows += [(i + k, " ".join(edited(rng, base, share))) for k, share in enumerate((0.001, 0.03, 0.07, 0.15))]
    words = [t.split() for _, t in rows]
    root = list(range(len(rows)))
    pairs = 0
    for i in range(len(rows)):
        for j in range(i):
            if similar(words[i], words[j]):
                pairs += 1
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    assert pairs > 100
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(texts(spark, rows)).collect()}
    wrong = [i for i in root if got[i] != root[i]]
    assert all(got[i] >= root[i] for i in got), "unlike texts share a class"
    assert len(wrong) <= 0.02 * len(rows)


def test_one_text_of_a_class_stays_whatever_its_id(spark):
    rng = random.Random(22)
    copy, other, lone = prose(rng, 100), prose(rng, 100), prose(rng, 50)
    rows = [*odd_rows(rng), (10, copy), (11, f"{copy} more"), (11, other), (None, f"{copy} again"), (None, lone)]
    got = drop_near_duplicates(texts(spark, rows))
    assert got.columns == ["doc_id", "text", "score", "ids"]
    want = [*rows[:7], (11, other), (None, lone)]
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert drop_near_duplicates(texts(spark, [])).count() == 0
