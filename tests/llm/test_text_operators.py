"""The text operators on small tables with odd rows. All texts, labels and URLs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import zlib

import numpy as np
import pandas as pd
import pytest

from tickerpulse.llm import decontamination, near_duplicates, packed_ids, packing, toxicity, url_models
from tickerpulse.llm.revisits import resolve_revisits
from tickerpulse.llm.tokens import Encoder, tokenizer_json
from tickerpulse.llm.vector_links import link_vectors

TEXTS = "doc_id long, text string, score string, ids string"


def texts(spark, rows):
    return spark.createDataFrame([(d, t, "x", "y") for d, t in rows], TEXTS)


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 7))) for _ in range(n))


def odd_rows(rng: random.Random) -> list[tuple[int | None, str | None]]:
    return [(0, None), (1, ""), (2, "  \n "), (3, "short"), (4, prose(rng, 30_000)), (None, "no id here at all")]


def test_encoder_equals_the_tokenizer():
    encoder, rng = Encoder(tokenizer_json()), random.Random(3)
    sample = ["".join(rng.choice(" \n\tab1!,.'sé　") for _ in range(rng.randint(0, 40))) for _ in range(3_000)]
    sample += ["", " ", "a  b", "<|endoftext|> a<|endoftext|>", prose(rng, 500)]
    plain = [e.ids for e in encoder.tokenizer.encode_batch(sample, add_special_tokens=False)]
    assert [x.tolist() for x in encoder.encode(sample)] == plain


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_bits_unpack_anywhere(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 999, dtype=np.uint32)
    assert (packed_ids.unpack(packed_ids.pack(ids, width), width, 123, 777) == ids[123:777]).all()


def test_stored_ids_come_back(spark, tmp_path):
    rng = random.Random(4)
    rows = [*odd_rows(rng)[:5], *((i, prose(rng, 60)) for i in range(5, 40))]
    path = packed_ids.write_ids(texts(spark, rows), str(tmp_path / "ids"))
    got = {r["doc_id"]: r for r in packed_ids.read_ids(spark, path).collect()}
    expected = {d: [*x.tolist(), 2] for (d, _), x in zip(rows, Encoder(tokenizer_json()).encode([t for _, t in rows]))}
    flat = [i for d in sorted(expected) for i in expected[d]]
    for d, ids in expected.items():
        assert np.frombuffer(got[d]["ids"], "<u4").tolist() == ids
        assert flat[got[d]["start"]:got[d]["start"] + len(ids)] == ids
    assert packed_ids.read_range(spark, path, 50, 20_000).tolist() == flat[50:20_000]


def test_plan_is_best_fit_decreasing():
    rng = random.Random(5)
    for _ in range(200):
        capacity = rng.randint(1, 30)
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 60))), reverse=True)
        rooms: list[int] = []
        for n in lengths:
            fits = [(r, i) for i, r in enumerate(rooms) if r >= n]
            if fits:
                rooms[min(fits)[1]] -= n
            else:
                rooms.append(capacity - n)
        plan = packing.plan_bins({n: lengths.count(n) for n in lengths}, capacity)
        used = {b + k for b, p, e in zip(plan["bin"], plan["pieces"], plan["each"]) for k in range(-(-p // e))}
        assert len(used) == len(rooms) and plan["pieces"].sum() == len(lengths)


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(6)
    rows = [*odd_rows(rng), *((i, prose(rng, rng.randint(0, 400))) for i in range(5, 80)), (79, "again")]
    out = packing.pack_pieces(packing.cut_documents(texts(spark, rows))).toPandas().sort_values(["sequence_id", "offset"])
    before = out.groupby("sequence_id")["length"].cumsum() - out["length"]
    assert (out["offset"] == before).all() and out.groupby("sequence_id")["length"].sum().max() <= 1024
    whole = out[out["doc_id"] == 4].sort_values("piece")
    ids = np.frombuffer(b"".join(whole["ids"]), "<u4")
    assert ids.tolist() == [*Encoder(tokenizer_json()).encode([rows[4][1]])[0].tolist(), 2]
    assert (whole["length"].iloc[1:] == 1024).all()


def test_near_copies_share_a_class(spark):
    rng = random.Random(7)
    base = prose(rng, 300).split()
    edited = [*base[:100], "changed", *base[101:200], *base[202:]]
    rows = [*odd_rows(rng), (10, " ".join(base)), (11, " ".join(edited)), (12, " ".join(base)), (13, prose(rng, 300)),
            (14, " ".join(base[150:] + base[:150][::-1])), (15, "short"), (16, "")]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(texts(spark, rows)).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, None: None, 10: 10, 11: 10, 12: 10, 13: 13, 14: 14, 15: 3, 16: 16}


def test_near_copies_on_one_template_share_a_class(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP", 10)
    rng = random.Random(13)
    template, rows = prose(rng, 104), []
    for i in range(0, 400, 2):
        both = prose(rng, 12)
        rows += [(i + k, f"{template} {both} {prose(rng, 11)}") for k in (0, 1)]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(texts(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i in range(400)}


def test_edit_distance_equals_the_plain_table():
    rng = random.Random(8)
    for _ in range(500):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(a, 15))) for a in (1, 0))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern):
            new = [i + 1]
            for j, d in enumerate(text):
                new.append(min(row[j] + (c != d), row[j + 1] + 1, new[-1] + 1))
            row = new
        assert decontamination.least_distance(pattern, text) == min(row)


def test_test_items_are_found_with_edits(spark):
    rng = random.Random(9)
    item = prose(rng, 30)
    items = spark.createDataFrame([(1, item), (2, None), (3, " "), (1, item)], "item_id long, text string")
    near = item[:20] + "#" + item[21:70] + item[72:]
    rows = [*odd_rows(rng), (10, f"{prose(rng, 50)} {item.upper()}\n{prose(rng, 9)}"), (11, f"x {near} y"), (12, item[:60])]
    got = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontamination.find_items(texts(spark, rows), items).collect()}
    assert got == {(10, 1, 0), (11, 1, 3)}
    assert decontamination.remove_contaminated(texts(spark, rows), items).count() == len(rows) - 2
    shared = texts(spark, [(None, item), (None, "clean"), (20, item), (20, "clean too")])
    assert {r["text"] for r in decontamination.remove_contaminated(shared, items).collect()} == {"clean", "clean too"}


def test_short_items_are_whole_words(spark):
    items = spark.createDataFrame([(1, "art"), (2, "(b)")], "item_id long, text string")
    rows = [(1, "a part of"), (2, "Art"), (3, "state of the art."), (4, "arts"), (5, "part art"), (6, "a(b)c")]
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(texts(spark, rows), items).collect()} == {
        (2, 1), (3, 1), (5, 1), (6, 2)}


def test_toxicity_on_texts_it_has_not_seen(spark):
    rng = random.Random(10)
    rows = [(f"{prose(rng, 40)} {'vilebrute' if i % 4 == 0 else 'mildsoul'} {prose(rng, 40)}", int(i % 4 == 0)) for i in range(600)]
    labelled = spark.createDataFrame([*rows[:400], (None, 0), ("", None)], "text string, toxic int")
    docs = texts(spark, [*odd_rows(rng), *((100 + i, t) for i, (t, _) in enumerate(rows[400:]))])
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labelled).collect()}
    assert len(got) == 206 and all(0 <= r["score"] <= 1 for r in got.values())
    assert np.mean([got[100 + i]["predicted"] == y for i, (_, y) in enumerate(rows[400:])]) > 0.97
    assert toxicity.score_toxicity(docs, labelled.limit(0)).count() == 206


def test_rules_decide_before_the_models(spark):
    urls = ["http://a.NET/x", "http://net", "https://b.example.net/en/1?q#f", "http://example.com/de/", "http://m.org/fr/", None,
            "no scheme", "http://xnet/", *(f"http://a{i}.net/win/{i}" for i in range(30)), *(f"http://a{i}.org/fr/news/{i}" for i in range(30)),
            "http://b.info/win/7", "http://b.info/fr/news/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_models.judge_urls(pages).collect()}
    assert got["http://a.NET/x"] == ("a.net", "/x", "net/", "block")
    assert got["http://net"][:3] == ("net", "", None)
    assert got["https://b.example.net/en/1?q#f"] == ("b.example.net", "/en/1", "example.net/en/", "allow")
    assert got[None] == ("", "", None, "allow") and got["no scheme"][:3] == ("", "", None)
    assert got["http://b.info/win/7"][3] == "block" and got["http://b.info/fr/news/7"][3] == "allow"


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(11)
    centres = rng.standard_normal((40, 16))
    rows = np.concatenate([centres + 0.15 * rng.standard_normal(centres.shape) for _ in range(6)])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    data = [(i, [float(x) for x in r]) for i, r in enumerate(rows)] + [(1000 + i, x) for i, x in enumerate(odd)]
    got = link_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>"), window=32).toPandas().set_index("vec_id").sort_index()
    unit = rows.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    labels = pd.Series(range(len(rows)))
    for _ in rows:
        labels = pd.Series([labels[row].min() for row in linked])
    assert (got["component_id"].loc[:239] == labels).all() and (got["n_links"].loc[:239] == linked.sum(axis=1) - 1).all()
    assert (got["n_links"].loc[1000:] == 0).all() and got["kept"].loc[1000:].all()


def test_vector_links_are_whole_in_large_tables(spark):
    rng = np.random.default_rng(12)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    common = unit(rng.standard_normal((1, 64)))
    first = unit(unit(rng.standard_normal((1_000, 64))) + common)
    aside = rng.standard_normal(first.shape)
    aside = unit(aside - (aside * first).sum(axis=1)[:, None] * first)
    rows = np.concatenate((first, 0.905 * first + (1 - 0.905 ** 2) ** 0.5 * aside, np.repeat(first[:1], 50, axis=0)))
    got = link_vectors(spark.createDataFrame(pd.DataFrame({"vec_id": range(len(rows)), "embedding": rows.tolist()})),
                       window=16).toPandas().set_index("vec_id").sort_index()
    linked = unit(rows) @ unit(rows).T >= 0.9
    labels = np.arange(len(rows))
    while (new := np.where(linked, labels, len(rows)).min(axis=1)).tolist() != labels.tolist():
        labels = new
    assert (got["n_links"] == linked.sum(axis=1) - 1).all() and (got["component_id"] == labels).all()


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hours: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)
    tag = lambda x: [("ETag", x), ("Content-Length", "0")]
    rows = [(1, "http://A.org:80/x", at(0), "response", [("etag", "1"), ("Content-Length", "5")], "old"),
            (2, "http://a.org/x#y", at(30), "response", tag("2"), "new"), (3, "http://a.org/x", at(29), "revisit", tag("1"), None),
            (4, "http://a.org/x", at(31), "revisit", tag("W/2"), None), (5, "http://a.org/x", at(32), "revisit", tag("1"), None),
            (6, "http://b.org", at(1), "revisit", None, None), (7, None, None, "revisit", None, None)]
    schema = "record_id long, url string, captured timestamp, kind string, headers array<struct<name:string,value:string>>, payload string"
    got = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r["outcome"], r["payload"]) for k, r in got.items()} == {
        3: ("resolved", "old"), 4: ("resolved", "new"), 5: ("changed", None), 6: ("missing", None), 7: ("missing", None)}
    assert {(h["name"], h["value"]) for h in got[3]["headers"]} == {("Content-Length", "5"), ("ETag", "1")}


def test_checksums_of_ids_are_of_little_endian_words(spark):
    piece = packing.cut_documents(texts(spark, [(1, "a b")])).selectExpr("crc32(ids) c", "ids").first()
    assert piece["c"] == zlib.crc32(bytes(piece["ids"]))
