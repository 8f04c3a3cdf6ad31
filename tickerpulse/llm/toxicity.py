"""Score texts for toxicity with a linear classifier over character n-grams.

Each text becomes the set of its hashed n-grams. A feature's value is the log ratio of how often it
occurs in toxic and in other labelled texts, smoothed; logistic regression then weighs the features.
The ratios use every labelled text; the regression fits on a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import sequences
from tickerpulse.llm.tables import row_key, slices
from tickerpulse.operators.dims import small_side
from tickerpulse.sources.tables import read_table

SIZES = (4, 5, 6)
BITS = 18
#: Labelled texts that the regression fits on, at most (a random sample if there are more).
SAMPLE = 8_000
#: Label rows up to which the labels are broadcast; more are joined by shuffling.
BROADCAST_LABELS = 2_000_000
STEPS = 100
CHANCE = 4.0
RIDGE = 1e-3


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The different features of each text, one text after another, and how many each has.

    Texts are compared in lower case, with a space before and after; null is an empty text.
    """
    seen = np.zeros(1 << BITS, dtype=bool)
    found, counts = [], np.zeros(len(texts), dtype=np.int64)
    for a, b in sequences.chunks(texts):
        parts = [f" {(t or '').lower()} ".encode("utf-32-le", "surrogatepass") for t in texts[a:b]]
        ends = np.cumsum([len(p) // 4 for p in parts])
        codes = np.frombuffer(b"".join(parts), dtype="<u4").astype(np.uint64)
        prefix = sequences.prefix_hashes(sequences.mix(codes + np.uint64(1)))
        grams = [(sequences.window_hashes(prefix, n) >> np.uint64(64 - BITS)).astype(np.int32) for n in SIZES
                 if len(codes) >= n]
        for i, (first, last) in enumerate(zip([0, *ends[:-1]], ends)):
            for n, hashes in zip(SIZES, grams):
                seen[hashes[first:max(first, last - n + 1)]] = True
            own = np.flatnonzero(seen).astype(np.int32)
            seen[own] = False
            found.append(own)
            counts[a + i] = len(own)
    return np.concatenate(found) if found else np.zeros(0, np.int32), counts


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Each feature's log ratio of its shares in toxic and in other texts, from its counts in both.

    Ratios within ``CHANCE`` standard errors of the average text's are 0: with hundreds of thousands
    of features, those would be mostly noise.
    """
    p, q = toxic + 0.5, clean + 0.5
    ratios = np.log(p / p.sum()) - np.log(q / q.sum())
    return np.where(np.abs(ratios) > CHANCE * np.sqrt(1 / p + 1 / q), ratios, 0.0)


def fit(index: np.ndarray, counts: np.ndarray, labels: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights (ratios included) and bias of a ridge logistic regression, by Adam over all rows."""
    row = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    scale = ratios / max(1e-9, np.sqrt(np.bincount(row, (ratios ** 2)[index], len(counts)).mean()))
    weights, bias = np.zeros(len(ratios)), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    mean, square = np.zeros(len(ratios) + 1), np.zeros(len(ratios) + 1)
    for step in range(1, STEPS + 1):
        odds = np.bincount(row, (weights * scale)[index], len(counts)) + bias
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / len(labels)
        slope = np.append(scale * np.bincount(index, error[row], len(ratios)) + RIDGE * weights / len(labels), error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        weights -= move[:-1]
        bias -= move[-1]
    return weights * scale, bias


def train(texts: DataFrame) -> tuple[np.ndarray, float]:
    """Learn feature weights and bias from ``text`` and ``toxic`` (1 or 0; other rows are ignored).

    Without texts of both kinds, the weights are 0 and the score is the same for every text.
    """
    texts = texts.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"), row_key(
        *texts.columns).alias("key"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, (1 << BITS) + 1), dtype=np.int64)
        for batch in slices(batches):
            index, sizes = features(batch.column("text").to_pylist())
            labels = batch.column("toxic").to_numpy()
            for kind in (0, 1):
                sums[kind, :-1] += np.bincount(index[np.repeat(labels, sizes) == kind], minlength=1 << BITS)
                sums[kind, -1] += (labels == kind).sum()
        some = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(x[some]) for x in sums)],
                                         names=["feature", "clean", "toxic"])

    # One row for each feature at most, whatever the number of texts; the last counts the texts.
    rows = (texts.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    sums = np.zeros((2, (1 << BITS) + 1))
    sums[:, rows["feature"].to_numpy(dtype=np.int64)] = rows[["clean", "toxic"]].to_numpy().T
    clean, toxic = sums[:, -1]
    if not clean or not toxic:
        return np.zeros(1 << BITS), float(np.log((toxic + 1) / (clean + 1)))
    ratios = log_count_ratios(sums[1, :-1], sums[0, :-1])
    telling = np.packbits(ratios != 0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.unpackbits(telling).astype(bool)
        for batch in slices(batches):
            index, sizes = features(batch.column("text").to_pylist())
            ends = np.cumsum(sizes)
            own = [part[told[part]] for part in (index[a:b] for a, b in zip(ends - sizes, ends))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, pa.list_(pa.int32()))],
                                             names=["toxic", "found"])

    chosen = texts.where(F.pmod("key", F.lit(int(clean + toxic))) < SAMPLE)
    sample = chosen.mapInArrow(describe, "toxic int, found array<int>").limit(2 * SAMPLE).toArrow().combine_chunks()
    if not len(sample):
        return np.zeros(1 << BITS), float(np.log((toxic + 1) / (clean + 1)))
    found = sample["found"]
    return fit(pc.list_flatten(found).to_numpy(), pc.list_value_length(found).to_numpy(),
               sample["toxic"].to_numpy().astype(float), ratios)


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.5 on) by ``text``.

    ``labelled`` has ``text`` and ``toxic`` to learn from. Whole texts count; null is an empty text.
    Other columns are kept, and columns of the added names are replaced.
    """
    weights, bias = train(labelled)
    some = np.flatnonzero(weights)
    values = weights[some]
    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS)
        table[some] = values
        for batch in slices(batches):
            index, sizes = features(batch.column("text").to_pylist())
            odds = np.bincount(np.repeat(np.arange(len(sizes)), sizes), table[index], len(sizes)) + bias
            scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=[*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(score, docs.select("*").schema.add("score", "double").add("predicted", "integer"))


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's label is kept for testing: one in five, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of the labelled documents that aren't held out."""
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out("doc_id")).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(small_side(known, max_rows=BROADCAST_LABELS), "doc_id").drop("doc_id")


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, labelled_texts(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
