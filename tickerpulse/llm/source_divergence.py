"""Compare how the sources of each language use its terms.

Terms that too few documents hold are sorted out by refining prefixes: the different terms of all documents are counted
by their first ``FIRST`` characters, then by twice as many, and so on. A prefix below the threshold is discarded with all
that begins with it, so longer prefixes are counted only where a frequent term can still be. A term is settled once a
prefix is as long as the whole term; as a document adds one to it, its count is then that of its documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.llm.tables import slices, whole_keys, written
from tickerpulse.operators.dims import small_side
from tickerpulse.sources.tables import read_table

LEAST = 3
TOP = 200
#: Characters of the first prefixes.
FIRST = 12
#: Prefixes up to which the surviving ones are broadcast; more are joined by shuffling.
BROADCAST_PREFIXES = 500_000

#: Counts that one task holds for its terms at a time, sources without a term included.
CELLS = 500_000

#: Letters and all bytes of non-ASCII characters make up terms; A-Z is lower-cased, and other bytes separate terms.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()

BAGS = "lang int, source int, terms array<struct<term: string, n: long>>"
PARTS = "lang int, source int, part string, item string, value long"


class Sources(NamedTuple):
    """The numbers of a language's sources, how many terms each has, and how many different ones the language has."""

    numbers: np.ndarray
    total: np.ndarray
    kinds: int


def _count_terms(numbers: dict[tuple[str, str], tuple[int, int]]):
    """The different terms of each document with how often it has them, and the numbers of its language and source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, counts, ends = [], [], [0]
            for text in batch.column("text").to_pylist():
                own = Counter(text.translate(LETTERS).split())
                terms += own
                counts += own.values()
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            place = np.array([numbers[x] for x in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())],
                             dtype=np.int32).reshape(-1, 2)
            uses = pa.StructArray.from_arrays([pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["term", "n"])
            yield pa.RecordBatch.from_arrays([pa.array(place[:, 0]), pa.array(place[:, 1]), pa.ListArray.from_arrays(ends, uses)],
                                             names=["lang", "source", "terms"])
    return run


def frequent_terms(bags: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang`` and ``term`` of the terms that ``least`` documents of a language or more have.

    ``bags`` has the language and the different ``terms`` of each document, as structs with a ``term``.
    """
    settled, above, low, size = [], None, 0, FIRST
    while above is None or not above.isEmpty():
        found = (bags.select("lang", F.inline("terms")).where(F.char_length("term") >= low)
                 .select("lang", F.substring("term", 1, size).alias("prefix")))
        if above is not None:
            found = (found.withColumn("above", F.substring("prefix", 1, low))
                     .join(small_side(above.withColumnRenamed("prefix", "above"), max_rows=BROADCAST_PREFIXES), ["lang", "above"],
                           "left_semi"))
        found = found.groupBy("lang", "prefix").agg(F.count(F.lit(1)).alias("docs"))
        level = written(found.where(F.col("docs") >= least).select("lang", "prefix"), "term-prefixes")
        settled.append(level.where(F.char_length("prefix") < size))
        above, low, size = level.where(F.char_length("prefix") == size), size, 2 * size
    return reduce(DataFrame.unionByName, settled).withColumnRenamed("prefix", "term")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """One plus each smoothed count's share of ``total`` in billionths, rounded down; exact for totals up to 9e15."""
    rest, out = counts + 1, np.ones_like(counts)
    for digits in (1_000_000, 1_000, 1):
        rest = rest * 1_000
        out += rest // total * digits
        rest = rest % total
    return out


def _measure(languages: dict[int, Sources], top: int):
    """Distances between sources, summed over the terms that arrive, and the ``top`` terms of each source."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        widest = max(len(own.numbers) for own in languages.values())
        sums = {lang: np.zeros((len(own.numbers),) * 2, dtype=np.int64) for lang, own in languages.items()}
        for frame in whole_keys(frames, "term", max(1, CELLS // widest)):
            typical = []
            for lang, rows in frame.groupby("lang"):
                numbers, total, kinds = languages[lang]
                place, terms = pd.factorize(rows["term"])
                counts = np.zeros((len(terms), len(numbers)), dtype=np.int64)
                counts[place, np.searchsorted(numbers, rows["source"])] = rows["n"]
                share, usual = shares(counts, total + kinds), shares(counts.sum(axis=1), total.sum() + kinds)
                for i, number in enumerate(numbers):
                    other = share[:, i:i + 1]
                    sums[lang][:, i] += ((share - other) ** 2 // other).sum(axis=0)
                    own = np.flatnonzero((counts[:, i] > 0) & (share[:, i] > usual))
                    value = (share[own, i] - usual[own]) ** 2 // usual[own]
                    if len(own) > top:
                        # Terms as far as the last one that can rank stay, as their order decides.
                        far = value >= np.partition(value, -top)[-top]
                        own, value = own[far], value[far]
                    typical.append(pd.DataFrame({"lang": lang, "source": number, "part": "term", "item": terms[own], "value": value}))
            yield pd.concat(typical)
        for lang, (numbers, *_) in languages.items():
            a, b = np.nonzero(sums[lang])
            yield pd.DataFrame({"lang": lang, "source": numbers[a], "part": "pair", "item": numbers[b].astype(str), "value": sums[lang][a, b]})
    return run


def source_divergence(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """How far the sources of each language differ in their use of terms, and through which terms.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased; only those in ``least`` documents of a language
    or more count. A term's share in a group of documents is its smoothed part of all terms there, in billionths.
    The distance of a share ``p`` from a share ``q`` is ``(p - q)**2 / q``, rounded down.

    Reads ``text``, ``lang`` and ``source``, where null is an empty text; other columns are ignored. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 by falling value, then item). Part ``pair``: the
    distance of the source from each other source of the language, summed over all terms. Part ``term``: the ``top``
    terms that the source uses more than the language as a whole, by distance. The list of sources and the distances
    between them fit one machine, as they are part of the result.
    """
    text, lang, source = (F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source"))
    groups = docs.select(lang, source).distinct().toPandas().sort_values(["lang", "source"], ignore_index=True)
    groups["code"] = pd.factorize(groups["lang"])[0]
    numbers = {(g.lang, g.source): (g.code, g.Index) for g in groups.itertuples()}
    bags = written(docs.select(lang, source, text.cast("binary").alias("text")).mapInArrow(_count_terms(numbers), BAGS), "term-bags")
    kept = written(frequent_terms(bags, least), "frequent-terms")
    uses = written(bags.select("lang", "source", F.inline("terms"))
                   .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
                   .join(kept, ["lang", "term"], "left_semi"), "term-uses")

    total = uses.groupBy("source").agg(F.sum("n").alias("n")).toPandas().set_index("source")["n"].reindex(groups.index, fill_value=0)
    kinds = kept.groupBy("lang").count().toPandas().set_index("lang")["count"]
    languages = {code: Sources(own.index.to_numpy(), total[own.index].to_numpy(), int(kinds.get(code, 0)))
                 for code, own in groups.groupby("code")}
    measured = (uses.repartition("term").sortWithinPartitions("term").mapInPandas(_measure(languages, top), PARTS)
                if languages else docs.sparkSession.createDataFrame([], PARTS))
    measured = written(measured, "distances")

    named = F.broadcast(docs.sparkSession.createDataFrame(
        [(g.Index, g.lang, g.source) for g in groups.itertuples()], "number int, lang string, source string"))
    one, other = named.withColumnRenamed("number", "a"), named.select("lang", F.col("number").alias("b"), F.col("source").alias("item"))
    sums = (measured.where("part = 'pair'").groupBy(F.col("source").alias("a"), F.col("item").cast("int").alias("b"))
            .agg(F.sum("value").alias("value")))
    # Every pair has a row, even if its language keeps no term.
    pairs = (one.join(other, "lang").where("a != b").join(sums, ["a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    terms = (measured.where("part = 'term'").select(F.col("source").alias("number"), "part", "item", "value")
             .join(named, "number").select("lang", "source", "part", "item", "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def source_divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the terms that mark each source."""
    return source_divergence(read_table(spark, root, "documents"))
