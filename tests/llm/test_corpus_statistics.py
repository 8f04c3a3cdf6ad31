"""Common lines, source divergence and spellings against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tickerpulse.llm import common_lines, source_divergence, spellings

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCALE = 1_000_000_000


def plain_common_lines(texts: list[str | None], least: int) -> list[tuple[int, int, str | None]]:
    keys = [[line.strip(" \t\n\v\f\r").translate(UPPER) for line in (t or "").split("\n")] for t in texts]
    docs = Counter(k for own in keys for k in set(own) if k)
    out = []
    for text, own in zip(texts, keys):
        stay = [line for line, k in zip((text or "").split("\n"), own) if docs[k] < least]
        out.append((len(own), len(own) - len(stay), None if text is None else "\n".join(stay)))
    return out


def plain_divergence(docs: list[tuple[str | None, str | None, str | None]], least: int, top: int) -> set[tuple]:
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        uses[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang, counts in held.items():
        kept = [t for t, n in counts.items() if n >= least]
        own = {s: c for (code, s), c in uses.items() if code == lang}

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + SCALE * (count[t] + 1) // (total + len(kept)) for t in kept}

        share, usual = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(o, sum((share[s][t] - share[o][t]) ** 2 // share[o][t] for t in kept)) for o in own if o != s]
            terms = [(t, (share[s][t] - usual[t]) ** 2 // usual[t]) for t in kept if own[s][t] and share[s][t] > usual[t]]
            for part, items, most in (("pair", pairs, len(own)), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_spellings(words: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= ratio * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root] is not None:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return out


def test_lines_of_many_documents_go(spark):
    rng = random.Random(1)
    lines = ["menu", " MENU\t", "ümlaut Ä", "ÜMLAUT Ä", "", "  ", "\v\f", *(f"line {i}" for i in range(20))]
    texts = [None, "", "\n", "\n\n", "menu", *("\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(60)),
             "\n".join(f"own {i}" for i in range(20_000)) + "\nmenu"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, line_key string, n_lines string")
    for least in (1, 10):
        out = common_lines.drop_common_lines(docs, least).collect()
        got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in out}
        assert [got[i] for i in range(len(texts))] == plain_common_lines(texts, least)
        assert all(r["line_key"] == "x" for r in out)
    assert common_lines.drop_common_lines(docs.limit(0)).count() == 0


def test_repeated_rows_and_null_ids_lose_the_same_lines(spark):
    docs = spark.createDataFrame([(i, f"all\n{i}\nall") for i in range(9)] + [(None, "all\nx"), (None, "all\nx")],
                                 "doc_id long, text string")
    got = common_lines.drop_common_lines(docs, 10).collect()
    assert sorted(r["text"] for r in got) == sorted([*map(str, range(9)), "x", "x"])
    assert common_lines.drop_common_lines(docs, 11).where("n_dropped > 0").isEmpty()


def test_runs_merge_and_remember_earlier_batches(spark, tmp_path):
    runs, total = common_lines.LineRuns(spark, str(tmp_path / "runs"), 3), Counter()
    for batch in range(17):
        rng = random.Random(batch)
        rows = [rng.randrange(60) for _ in range(10)]
        total.update(rows)
        runs.add(spark.createDataFrame([(x,) for x in rows], "line long"))
        assert {r["line"] for r in runs.common().collect()} == {x for x, n in total.items() if n >= 3}
    again = common_lines.LineRuns(spark, str(tmp_path / "runs"), 3)
    assert [(a, b) for a, b, _ in again.runs()] == [(0, 15), (16, 16)]


def test_divergence_equals_the_plain_version(spark):
    rng = random.Random(2)
    words = ["the", "The", "thesis", "theses", "thermometer", "thermometers", "été", "ÉTÉ", "语言模型训练数据", "a", "of"]
    docs = [(None, None, None), ("", "en", "s0"), ("12 _ 3", "xx", "s1"), ("12", "xx", "s2"), ("the " * 9_000, "en", "s1"),
            *((" ".join(rng.choices(words, k=rng.randint(0, 9))), rng.choice(["en", "de", None]), f"s{rng.randrange(4)}")
              for _ in range(80))]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "text string, lang string, source string, term string, n int")
    for least, top in ((3, 200), (12, 2)):
        got = {tuple(r) for r in source_divergence.source_divergence(frame, least, top).collect()}
        assert got == plain_divergence(docs, least, top)
    assert source_divergence.source_divergence(frame.limit(0)).count() == 0


def test_terms_are_counted_by_document_from_plain_rows(spark):
    long = "thermometers"
    bags = [(0, [(long + end, 9) for end in "abcd"]), (0, [(long + "a", 1), ("a", 1)]), (0, [(long + "a", 1)]), (1, [("a", 5)])]
    frame = spark.createDataFrame(bags, "lang int, terms array<struct<term: string, n: long>>")
    assert [tuple(r) for r in source_divergence.frequent_terms(frame, 3).collect()] == [(0, long + "a")]


@pytest.mark.parametrize("part", [2, 4_096])
def test_spellings_equal_the_plain_version(spark, monkeypatch, part):
    monkeypatch.setattr(spellings, "PART", part)
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))): rng.choice([5, 6, 30, 150, 800]) for _ in range(300)}
    words |= {"x" * 9_000: 7, "x" * 9_001: 90, "": 3}
    frame = spark.createDataFrame([(w, n, "x") for w, n in words.items()] + [(None, 9, "x")], "word string, n long, form string")
    assert {tuple(r) for r in spellings.group_spellings(frame).collect()} == plain_spellings(words, 5)
    assert spellings.group_spellings(frame.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Letter_letter lettER2 ÀÉ÷×à 字letters"), (2, None), (3, "")], "doc_id long, text string")
    words = spellings.word_runs(docs)
    assert {tuple(r) for r in spellings.count_words(words, 5, 1).collect()} == {("letter", 3), ("letters", 1), ("ÀÉ÷×à", 1)}
