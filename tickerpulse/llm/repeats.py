"""Find every stretch of a given length that occurs more than once in a corpus, exactly.

A window is ``length`` consecutive symbols (bytes or words) of one text. Each window has an
anchor, the smallest hash among its k-grams, so equal windows have equal anchors. Neighbouring
windows mostly share their anchor: each text falls into phrases, runs of windows with one
anchor, about ``(length - k) / 2`` windows long. Only one row per phrase is shuffled.

* A phrase whose anchor occurs once holds no repeat.
* A phrase that occurs several times is repeated as a whole.
* Where an anchor stands in different phrases, one copy of each different phrase is compared
  window by window, in one task that gets many anchors.
* An anchor with more than ``GROUP`` different phrases is split first. Each phrase is cut into
  pieces of neighbouring windows, placed by their distance from the anchor. Pieces can only share
  a window if they agree in the symbols that all their windows have, so only those stay together.
  Equal pieces become one. Groups that are still too large are split again, into smaller pieces.

No text is compared with all others, no group of copies is gathered, and nothing goes through
Spark's driver. Windows are equal when two 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm import sequences
from tickerpulse.llm.tables import slices, whole_keys, written

#: Different phrases around one anchor that a single task compares. The work grows in line with their number.
GROUP = 5_000
#: Pieces into which a window's length is cut at each split.
PIECES = 8
#: A phrase that makes up more than one in ``SHARES`` of all phrases is joined by broadcast. There are fewer than
#: ``SHARES`` of those, however large the corpus.
SHARES = 1_000

#: The low bits of a k-gram's hash make room for its place.
PLACES = np.uint64((1 << 32) - 1)

PHRASE = "key long, doc_id long, start int, size int, lead int, anchor long, content long"
CONTEXT = "anchor long, content long, doc_id long, n long, kinds long, lead int, symbols binary"
PIECE = "anchor long, content long, doc_id long, n long, part long, same long, at int, size int, lead int, symbols binary"
RUNS = "anchor long, content long, runs array<struct<a:int,b:int>>"


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat.

    ``words``: symbols are words, else bytes. ``length``: symbols in a window. ``anchor``:
    symbols in an anchor. ``earlier``: a window counts as repeated only if it also starts in
    a document with a smaller id, else if it also starts anywhere else.
    """

    words: bool
    length: int
    anchor: int
    earlier: bool

    def symbols(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The 64-bit values of all texts' symbols, and where each text starts and ends."""
        if self.words:
            values, bounds, *_ = sequences.words(texts)
            return values, bounds[:-1], bounds[1:]
        data, starts = sequences.join_texts(texts)
        return sequences.BYTE_VALUES[data], starts[:-1], starts[1:] - 1

    def phrases(self, values: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text number, start, size, symbols before the anchor, anchor and content hash of every phrase."""
        n = self.length
        has = np.flatnonzero(last - first >= n)
        if not len(has):
            return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
        prefix = sequences.prefix_hashes(values)
        grams = sequences.window_hashes(prefix, self.anchor)
        # The low bits hold the place, so that the leftmost of equal k-grams is the anchor.
        anchors = sequences.sliding_min(grams & ~PLACES | np.arange(len(grams), dtype=np.uint64), n - self.anchor + 1)
        begin, end = first[has], last[has] - n + 1
        changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        cuts = np.unique(np.concatenate((changes, begin, end)))
        owner = np.searchsorted(begin, cuts, side="right") - 1
        inside = (owner >= 0) & (cuts < end[owner])
        starts, ends, owner = cuts[inside], np.append(cuts[1:], len(anchors))[inside], owner[inside]
        content = sequences.stretch_hashes(prefix, starts, ends - 1 + n)
        at = (anchors[starts] & PLACES).astype(np.int64)
        return has[owner], starts - begin[owner], ends - starts, at - starts, grams[at].view(np.int64), content.view(np.int64)

    def joined(self, contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Some phrases' symbols end to end, their prefix hashes, and where each phrase starts and how long it is."""
        kind = np.uint64 if self.words else np.uint8
        data = np.frombuffer(b"".join(contexts), dtype=kind)
        sizes = np.array([len(c) for c in contexts], dtype=np.int64) // np.dtype(kind).itemsize
        prefix = sequences.prefix_hashes(data if self.words else sequences.BYTE_VALUES[data])
        return data, prefix, np.cumsum(sizes) - sizes, sizes

    def expand(self, contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hash, owner and offset of every window of some phrases' symbols."""
        _, prefix, starts, sizes = self.joined(contexts)
        hashes = sequences.window_hashes(prefix, self.length)
        count = sizes - self.length + 1
        owner = np.repeat(np.arange(len(contexts)), count)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        return hashes[starts[owner] + offset].view(np.int64), owner, offset


def _find_phrases(what: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            keys, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "doc_id"))
            for a, b in sequences.chunks(texts):
                owner, start, size, lead, anchor, content = what.phrases(*what.symbols(texts[a:b]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[a:b][owner]), pa.array(ids[a:b][owner]), pa.array(start.astype(np.int32)),
                     pa.array(size.astype(np.int32)), pa.array(lead.astype(np.int32)), pa.array(anchor), pa.array(content)],
                    names=["key", "doc_id", "start", "size", "lead", "anchor", "content"])
    return run


def _cut_contexts(what: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, wanted = batch.column("text").to_pylist(), batch.column("wanted").to_pylist()
            for a, b in sequences.chunks(texts):
                if what.words:
                    data, bounds, *_ = sequences.words(texts[a:b])
                else:
                    data, bounds = sequences.join_texts(texts[a:b])
                rows = [(w["anchor"], w["content"], w["doc_id"], w["n"], w["kinds"], w["lead"],
                         data[(at := first + w["start"]):at + w["size"] - 1 + what.length].tobytes())
                        for first, ws in zip(bounds, wanted[a:b]) for w in ws]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([r[i] for r in rows], pa.int64()) for i in range(5)),
                     pa.array([r[5] for r in rows], pa.int32()), pa.array([r[6] for r in rows], pa.binary())],
                    names=["anchor", "content", "doc_id", "n", "kinds", "lead", "symbols"])
    return run


def _as_runs(owner: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join consecutive offsets of one owner: the owner, first offset and end of each run."""
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner))[:len(first)] - 1
    return owner[first], offset[first], offset[last] + 1


def _compare(what: Windows):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_keys(frames, "anchor", GROUP):
            found = solve(frame)
            if found is not None:
                yield found

    def solve(f: pd.DataFrame) -> pd.DataFrame | None:
        hashes, owner, offset = what.expand(f["symbols"].tolist())
        _, kind = np.unique(hashes, return_inverse=True)
        if what.earlier:
            ids = f["doc_id"].to_numpy()[owner]
            least = np.full(kind.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, kind, ids)
            hit = least[kind] < ids
        else:
            n = f["n"].to_numpy()[owner]
            hit = (np.bincount(kind, weights=n)[kind] > 1) & (n == 1)
        if not hit.any():
            return None
        who, a, b = _as_runs(owner[hit], offset[hit])
        runs = pd.Series([{"a": int(x), "b": int(y)} for x, y in zip(a, b)], dtype=object).groupby(who).agg(list)
        out = f.loc[runs.index, ["anchor", "content"]]
        return out.assign(runs=runs)
    return run


def _cut_pieces(what: Windows, step: int):
    """Cut phrases where the distance of a window's start from the anchor is a multiple of ``step``.

    ``part`` is equal for pieces of one anchor and distance that agree in the symbols all their windows have,
    ``same`` for pieces that agree in all symbols.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2_000):
            data, prefix, starts, sizes = what.joined(batch.column("symbols").to_pylist())
            first = -batch.column("lead").to_numpy().astype(np.int64)
            end = first + sizes - what.length + 1
            count = (end - 1) // step - first // step + 1
            owner = np.repeat(np.arange(len(first)), count)
            block = (first // step)[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            a, b = np.maximum(block * step, first[owner]), np.minimum(block * step + step, end[owner])
            anchor = (starts - first)[owner]
            core = sequences.stretch_hashes(prefix, anchor + block * step + step - 1, anchor + block * step + what.length)
            same = sequences.stretch_hashes(prefix, anchor + a, anchor + b - 1 + what.length)
            group = batch.column("anchor").to_numpy().view(np.uint64)[owner]
            part = sequences.mix(core + sequences.mix(group + sequences.mix(block.view(np.uint64))))
            symbols = [data[x:y].tobytes() for x, y in zip(anchor + a, anchor + b - 1 + what.length)]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["anchor", "content", "doc_id", "n"]).take(pa.array(owner)).columns,
                 pa.array(part.view(np.int64)), pa.array(same.view(np.int64)),
                 *(pa.array(x.astype(np.int32)) for x in (a - first[owner], b - a, -a)), pa.array(symbols, pa.binary())],
                names=["anchor", "content", "doc_id", "n", "part", "same", "at", "size", "lead", "symbols"])
    return run


def _repeats_inside(what: Windows, contexts: DataFrame, step: int) -> DataFrame:
    """Which windows of each different phrase are repeated in another phrase of its anchor."""
    few = (contexts.where(F.col("kinds") <= GROUP).repartition("anchor").sortWithinPartitions("anchor")
           .mapInPandas(_compare(what), RUNS))
    large = contexts.where(F.col("kinds") > GROUP)
    if large.isEmpty():
        return few
    pieces = written(large.mapInArrow(_cut_pieces(what, step), PIECE), "pieces")
    different = written(pieces.groupBy("part", "same").agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"), F.any_value("lead").alias("lead"),
        F.any_value("symbols").alias("symbols")), "different-pieces")
    parts = different.groupBy("part").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    inside = _repeats_inside(what, written(different.join(parts, "part").select(
        F.col("part").alias("anchor"), F.col("same").alias("content"), "doc_id", "n", "kinds", "lead", "symbols"),
        "contexts"), max(1, step // PIECES))
    known = different.select("part", "same", F.col("n").alias("places"), F.col("doc_id").alias("least")).join(
        inside.select(F.col("anchor").alias("part"), F.col("content").alias("same"), "runs"), ["part", "same"], "left")
    whole = F.col("least") < F.col("doc_id") if what.earlier else F.col("places") > 1
    at = F.col("at")
    runs = F.when(whole, F.array(F.struct(at.alias("a"), (at + F.col("size")).alias("b")))).otherwise(
        F.transform("runs", lambda r: F.struct((at + r["a"]).alias("a"), (at + r["b"]).alias("b"))))
    many = (pieces.drop("symbols").join(known, ["part", "same"]).select("anchor", "content", runs.alias("runs"))
            .where("runs is not null").groupBy("anchor", "content").agg(F.flatten(F.collect_list("runs")).alias("runs")))
    return few.unionByName(many)


def repeated_spans(docs: DataFrame, what: Windows) -> DataFrame:
    """Where repeated windows cover the texts of ``docs`` (``key``, ``doc_id``, ``text``).

    Returns ``key`` and ``spans``, a list of symbol ranges ``(a, b)`` that may overlap, for
    each text that has any. ``key`` tells texts apart; ``doc_id`` (null: after all others)
    orders them.
    """
    docs = docs.select("key", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "text")
    found = written(docs.mapInArrow(_find_phrases(what), PHRASE), "phrases")
    phrases = found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "key", "start", "size", "lead")).alias("first"))
    anchors = (phrases.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("places"))
               .where("places > 1"))
    shared = written(phrases.join(anchors, "anchor").select("anchor", "content", "n", "first.*", "kinds"), "shared")

    wanted = shared.where("kinds > 1").groupBy("key").agg(
        F.collect_list(F.struct("anchor", "content", "doc_id", "n", "start", "size", "lead", "kinds")).alias("wanted"))
    contexts = written(docs.select("key", "text").join(wanted, "key").mapInArrow(_cut_contexts(what), CONTEXT),
                       "contexts")
    inside = _repeats_inside(what, contexts, max(1, what.length // PIECES))
    parts = written(shared.select("anchor", "content", "n", F.col("doc_id").alias("least"))
                    .join(inside, ["anchor", "content"], "left").where("n > 1 or runs is not null"),
                    "repeated-phrases")
    common = F.col("n") > found.count() / SHARES
    often, phrase = F.broadcast(parts.where(common)), ["anchor", "content"]
    places = found.join(often, phrase).unionByName(
        found.join(often.select(*phrase), phrase, "left_anti").join(parts.where(~common), phrase))
    whole = F.col("doc_id") > F.col("least") if what.earlier else F.col("n") > 1
    start, tail = F.col("start"), what.length - 1
    spans = F.when(whole, F.array(F.struct(start.alias("a"), (start + F.col("size") + tail).alias("b")))).otherwise(
        F.transform("runs", lambda r: F.struct((start + r["a"]).alias("a"), (start + r["b"] + tail).alias("b"))))
    return (places.select("key", spans.alias("spans")).where("spans is not null")
            .groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def merge_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted, disjoint and not touching ranges that cover the same symbols as ``spans``."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["a"], s["b"]) for s in spans or ()):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out
