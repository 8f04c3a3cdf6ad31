"""Group documents whose texts are nearly the same, by Order MinHash and banded alignment.

A text is the sequence of its shingles of five words, each labelled with how often it has occurred before. Each
of ``SKETCHES`` hash functions picks the ``PICKED`` smallest labelled shingles and keeps them in text order, so
texts share a sketch the likelier, the closer they are in edits. Texts that share one are candidates. Two texts
are linked if an alignment matches enough of their words in order: an edit changes one word but five shingles, so
copies with some edits share far fewer shingles than words.

Equal texts count as one throughout. In a small sketch, all texts are compared. In one that more than ``SMALL``
different texts share, each is first compared with the text that shares most sketches, which joins a group of
copies at a cost in line with its size. Only where that leaves several classes, texts of different classes are
compared too, in places of ``GROUP`` texts at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import sequences
from tickerpulse.llm.components import components
from tickerpulse.llm.tables import free_name, row_key, whole_keys, written
from tickerpulse.sources.tables import read_table

SHINGLE = 5
SKETCHES = 24
PICKED = 3
#: Different texts of a sketch that are compared with each other at once.
SMALL = 32
#: Different texts that are compared in one place.
GROUP = 1_000
#: Counters of a text's words, which bound how many words two texts can have in common.
COUNTERS = 1_024


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of each five consecutive words; a shorter text is one shingle."""
    size = min(SHINGLE, len(words))
    return sequences.window_hashes(sequences.prefix_hashes(words), size) if size else words


def labelled(hashes: np.ndarray) -> np.ndarray:
    """Tell repeated shingles of a text apart by the number of their occurrence."""
    order = np.argsort(hashes, kind="stable")
    sorted_ = hashes[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = sorted_[1:] != sorted_[:-1]
    place = np.arange(len(hashes))
    out = np.empty_like(hashes)
    out[order] = sorted_ + (place - np.maximum.accumulate(np.where(first, place, 0))).astype(np.uint64)
    return out


def sketches(hashes: np.ndarray) -> np.ndarray:
    """One hash for each hash function: its smallest labelled shingles, in text order."""
    own = sequences.mix(labelled(hashes))
    factors = sequences.mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
    ranks = own * factors[:, None]
    ranks ^= ranks >> np.uint64(32)
    ranks *= factors[::-1, None]
    picked = min(PICKED, len(own))
    places = np.sort(np.argpartition(ranks, picked - 1, axis=1)[:, :picked], axis=1)
    out = factors.copy()
    for column in own[places].T:
        out = sequences.mix(out + column)
    return out


def matched_in_order(a: np.ndarray, b: np.ndarray, least: float) -> int:
    """The most words of ``a`` and ``b`` that match in order, inside the band that can reach ``least``.

    Bit-parallel longest common subsequence. Texts with a similarity of ``least`` or more leave at most a
    share ``(1 - least) / (1 + least)`` of their words unmatched, which bounds how far matches shift.
    """
    band = int((len(a) + len(b)) * (1 - least) / (1 + least)) + 1
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - short:][::-1] != b[len(b) - short:][::-1])
    tail = int(differ[0]) if len(differ) else short
    a, b = a[:len(a) - tail].tolist(), b[:len(b) - tail].tolist()
    if not a or not b:
        return head + tail
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row, window = full, (1 << 2 * band + 1) - 1
    for j, x in enumerate(b):
        match = places.get(x, 0)
        if match:
            match &= window << (j - band) if j >= band else window >> (band - j)
            both = row & match
            row = ((row + both) | (row - both)) & full
    return head + tail + len(a) - row.bit_count()


def link_texts(texts: list[str], classes: np.ndarray, least: float, centred: bool = False) -> list[tuple[int, int]]:
    """Links that join those of ``classes`` that a chain of similar texts connects.

    If ``centred``, texts are compared with the first one only. Pairs are aligned if their classes aren't joined
    yet, and their lengths and words, in any order, allow enough matches.
    """
    words, bounds, *_ = sequences.words(texts)
    lengths, classes, links = np.diff(bounds), classes.copy(), []
    counters = np.repeat(np.arange(len(texts)), lengths) * COUNTERS + (words % np.uint64(COUNTERS)).astype(np.int64)
    counts = np.bincount(counters, minlength=len(texts) * COUNTERS).reshape(-1, COUNTERS).astype(np.int32)
    for i in range(1 if centred else len(texts)):
        near = (classes != classes[i]) & (np.minimum(lengths, lengths[i]) >= least * np.maximum(lengths, lengths[i]))
        near = np.flatnonzero(near[i + 1:]) + i + 1
        most = np.minimum(counts[near], counts[i]).sum(axis=1)
        for j in near[most >= least * (lengths[i] + lengths[near] - most)].tolist():
            if classes[i] != classes[j]:
                both = matched_in_order(words[bounds[i]:bounds[i + 1]], words[bounds[j]:bounds[j + 1]], least)
                if both >= least * (lengths[i] + lengths[j] - both):
                    links.append((i, j))
                    classes[classes == classes[j]] = classes[i]
    return links


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, keys = batch.column("text").to_pylist(), batch.column("key").to_numpy()
        for a, b in sequences.chunks(texts):
            words, bounds, *_ = sequences.words(texts[a:b])
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                found = np.concatenate([sketches(shingles(words[bounds[i]:bounds[i + 1]])) for i in full])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys[a:b][full], SKETCHES)), pa.array(found.view(np.int64))],
                    names=["key", "bucket"])


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The class of near duplicates each document is in, from ``doc_id`` and ``text``.

    Similarity is the words matched in order, over all words of both texts less those. Classes join documents
    that a chain of similar texts connects. Returns for each row ``doc_id``, ``class_id`` (the smallest id in the
    class) and ``kept``: true for one text of the class, which has that id. Equal texts are in one class; null
    texts and texts without words are alone and kept. A null id counts as the largest. Other columns are ignored;
    rows that repeat both id and text are kept or not together.
    """
    return _classed(docs, least).select("doc_id", "class_id", "kept")


def _places(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where texts are compared first (``key``, ``place``, ``centre``), and the members of large sketches."""
    small, large = members.where(F.col("n") <= SMALL), members.where(F.col("n") > SMALL)
    seen = members.groupBy("key").agg(F.count(F.lit(1)).alias("seen"))
    centres = large.join(seen, "key").groupBy("bucket").agg(F.max_by("key", F.struct("seen", "key")).alias("centre"))
    spokes = large.join(centres, "bucket").where("key != centre").select("centre", "key").distinct()
    parts = spokes.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("parts"))
    dealt = spokes.join(parts, "centre").withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int"))
    hubs = parts.select("centre", F.col("centre").alias("key"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    stars = dealt.select("centre", "key", "part").unionByName(hubs).select(
        "key", row_key("centre", "part").alias("place"), F.col("centre"))
    return small.select("key", F.col("bucket").alias("place"), F.lit(None).cast("long").alias("centre")).unionByName(stars), large


def _divided_places(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Where texts of large sketches meet those of other classes: ``key``, ``place`` and ``class``.

    The texts of a sketch's largest class meet all others, but not each other, so a large group of copies with a
    few strangers costs in line with its size.
    """
    named = large.join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "bucket", "key", F.coalesce("component", "key").alias("class"))
    half = GROUP // 2
    split = (named.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket")
             .agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n"))
             .where("n > n_main")
             .select("bucket", "main", F.ceil(F.col("n_main") / half).cast("int").alias("main_parts"),
                     F.ceil((F.col("n") - F.col("n_main")) / half).cast("int").alias("parts")))
    own, part, other = F.col("class") == F.col("main"), F.col("part"), F.col("other")
    mains, strangers = (F.sequence(F.lit(0), F.col(c) - 1) for c in ("main_parts", "parts"))
    dealt = named.join(split, "bucket").withColumn(
        "part", F.pmod(F.xxhash64("key"), F.when(own, F.col("main_parts")).otherwise(F.col("parts"))).cast("int"))
    met = dealt.withColumn("other", F.explode(F.when(own, strangers).otherwise(mains))).select(
        "key", "class", F.xxhash64("bucket", F.when(own, part).otherwise(other), F.when(own, other).otherwise(part)).alias("place"))
    apart = dealt.where(~own).withColumn("other", F.explode(strangers)).where("part != other").select(
        "key", "class", F.xxhash64("bucket", F.least(part, other), F.greatest(part, other), F.lit("strangers")).alias("place"))
    return met.unionByName(apart)


def _text_key(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").withColumn("key", F.xxhash64("text"))


def _classed(docs: DataFrame, least: float) -> DataFrame:
    """The classes, with the ``key`` of each row's text."""
    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_keys(frames, "place"):
            for _, group in frame.groupby("place"):
                group = group.drop_duplicates("key")
                centre = group["key"] == group["centre"]
                group = group.loc[centre.sort_values(ascending=False, kind="stable").index]
                keys = group["key"].to_numpy()
                links = link_texts(group["text"].tolist(), group["class"].to_numpy(), least, centre.any())
                yield pd.DataFrame([(keys[i], keys[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    docs = _text_key(docs)
    worded = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    first = worded.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    shared = written(docs.mapInArrow(_sketch, "key long, bucket long").distinct(), "sketches")
    buckets = (shared.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("least"),
                                            F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("members"))
               .where("n > 1").groupBy("n", "least", "members").agg(F.min("bucket").alias("bucket")))
    members = written(shared.join(buckets.select("bucket", "n"), "bucket"), "candidates")
    wanted = members.select("key").distinct().join(first, "key").withColumnRenamed("doc_id", "first_id")
    texts = written(worded.join(wanted.withColumnRenamed("key", "wanted"), (F.col("key") == F.col("wanted"))
                                & F.col("doc_id").eqNullSafe(F.col("first_id"))).select("key", "text").dropDuplicates(["key"]),
                    "candidate-texts")

    def compared(places: DataFrame) -> DataFrame:
        return (places.join(texts, "key").repartition("place").sortWithinPartitions("place")
                .select("place", "key", "class", "centre", "text").mapInPandas(link, "a long, b long"))

    places, large = _places(members)
    groups = written(components(compared(places.withColumn("class", F.col("key")))), "text-groups")
    divided = written(_divided_places(large, groups), "divided-sketches")
    if not divided.isEmpty():
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        more = compared(divided.withColumn("centre", F.lit(None).cast("long")))
        groups = written(components(known.unionByName(more)), "text-groups")
    named = first.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key"))
    classes = (named.join(named.groupBy("component").agg(best.alias("best")), "component")
               .select("key", F.col("best.doc_id").alias("class_id"), F.col("best.key").alias("kept_key")))
    alone = docs.where("text is null or not text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").select(
        "doc_id", "key", F.col("doc_id").alias("class_id"), F.lit(True).alias("kept"))
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("key") == F.col("kept_key"))
    return worded.join(classes, "key").select("doc_id", "key", "class_id", kept.alias("kept")).unionByName(alone)


def drop_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """All columns of one document of each class of near duplicates, as ``near_duplicate_classes`` keeps them."""
    row = free_name(docs, "row")
    dropped = _classed(docs, least).where("not kept").select(row_key("doc_id", "key").alias(row)).distinct()
    key = F.xxhash64("text")
    return (docs.withColumn(row, F.xxhash64(F.col("doc_id"), key, F.col("doc_id").isNull(), key.isNull()))
            .join(dropped, row, "left_anti").drop(row))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that each document is in."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
