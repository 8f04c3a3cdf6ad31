"""Link embeddings that point almost the same way, without comparing all with all.

In each pass the vectors are put in the order of a random hash: the signs of their projections on random
directions, one after another. Similar vectors mostly agree in the first signs and so stand close together.
Each is compared with its neighbours in that order, and the links of all passes join up to groups. Passes go on
until a round of them joins no more groups. All links inside a group are then counted exactly. Equal vectors
count as one throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.components import components
from tickerpulse.llm.tables import written
from tickerpulse.sources.tables import read_table

#: Passes in a round, at least.
PASSES = 16
#: Neighbours on either side that each vector is compared with in each pass, at least.
WINDOW = 1_024
SIGNS = 63
#: Vectors whose mean stands for the direction that all have in common.
SAMPLE = 1_000


def _order(passes: range, centres: dict[int, np.ndarray], seed: int):
    """The sign codes of each vector; every other pass takes them from the common direction, not from zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pandas()
            sizes = vectors.map(len).to_numpy(dtype=np.int32)
            codes = np.zeros((len(passes), len(vectors)), dtype=np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                rows = _unit(vectors.iloc[own])
                centred = rows - centres.get(int(size), 0)
                for at, k in enumerate(passes):
                    directions = np.random.default_rng([seed, k, size]).standard_normal((size, SIGNS))
                    signs = (centred if k % 2 else rows) @ directions > 0
                    codes[at, own] = signs @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))
            for at, k in enumerate(passes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(vectors), k, np.int32)), pa.array(sizes), pa.array(codes[at]),
                     batch.column("vec_id")], names=["pass", "size", "code", "vec_id"])
    return run


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _link_neighbours(least: float):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, same in frame.groupby(frame["vector"].map(len)):
            rows = _unit(same["vector"])
            linked = rows @ rows.T >= least
            np.fill_diagonal(linked, True)
            labels = np.arange(len(same))
            while True:
                new = np.where(linked, labels, len(same)).min(axis=1)
                new = new[new]
                if (new == labels).all():
                    break
                labels = new
            ids = same["vec_id"].to_numpy()
            out.append(pd.DataFrame({"a": ids, "b": ids[labels]}))
        edges = pd.concat(out)
        return edges[edges["a"] != edges["b"]]
    return run


def _count_links(least: float):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        ids, rows = frame["vec_id"].to_numpy(), _unit(frame["vector"])
        part, (i, j) = frame["part"].to_numpy(), frame[["i", "j"]].iloc[0]
        copies = frame["copies"].to_numpy(dtype=np.float64)
        left, right = np.flatnonzero(part == i), np.flatnonzero(part == j)
        linked = rows[left] @ rows[right].T >= least
        if i == j:
            np.fill_diagonal(linked, False)
            return pd.DataFrame({"vec_id": ids[left], "n": (linked @ copies[left]).astype(np.int64)})
        return pd.DataFrame({"vec_id": np.concatenate((ids[left], ids[right])),
                             "n": np.concatenate((linked @ copies[right], copies[left] @ linked)).astype(np.int64)})
    return run


def _neighbour_links(vectors: DataFrame, passes: range, centres: dict[int, np.ndarray], least: float, window: int,
                     seed: int) -> DataFrame:
    """Links ``a``, ``b`` that join all similar vectors that stand close together in some pass."""
    ordered = written(
        vectors.select("vec_id", "vector").mapInArrow(_order(passes, centres, seed), "pass int, size int, code long, vec_id long")
        .repartitionByRange("pass", "size", "code", "vec_id").sortWithinPartitions("pass", "size", "code", "vec_id")
        .select("vec_id", F.monotonically_increasing_id().alias("at")),
        "ordered-vectors")
    # One row for each partition of the ordered table.
    part, before, bases = F.shiftright("at", 33), 0, []
    for row in ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        bases.append((row["part"], before))
        before += row["n"]
    starts = vectors.sparkSession.createDataFrame(bases, "part long, base long")
    block = F.floor((F.col("base") + F.col("at").bitwiseAND((1 << 33) - 1)) / window)
    blocks = (ordered.withColumn("part", part).join(F.broadcast(starts), "part")
              .select("vec_id", F.explode(F.array(block, block + 1)).alias("block"))
              .join(vectors.select("vec_id", "vector"), "vec_id"))
    return blocks.groupBy("block").applyInPandas(_link_neighbours(least), "a long, b long").distinct()


def _between_groups(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The links whose ends aren't in one group yet."""
    for end in ("a", "b"):
        links = links.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")), end, "left")
    return links.where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b")


def passes_needed(rows: int, window: int = WINDOW) -> int:
    """Passes that find 99.9 % of the links at a cosine of 0.9 among ``rows`` vectors in random directions.

    Such a pair agrees in a sign with a chance of 0.86, and has to agree in ``log2(rows / window)`` of them.
    """
    found = 0.86 ** math.log2(max(rows / window, 2))
    return math.ceil(math.log(0.001) / math.log(1 - found))


def link_vectors(vectors: DataFrame, least: float = 0.9, passes: int = PASSES, window: int = WINDOW,
                 seed: int = 1) -> DataFrame:
    """Links between vectors with a cosine of ``least`` or more, from ``vec_id`` (unique) and ``embedding``.

    Returns for each row ``vec_id``, ``n_links`` (vectors linked with it), ``component_id`` (the smallest id that
    links lead to, its own included) and ``kept`` (whether that is its own). Vectors that are null or zero, have
    null or non-finite components, or differ in size link with nothing. Other columns are ignored.

    Up to ``window`` different vectors are all compared with each other. Among more, a round has ``passes`` passes or
    what ``passes_needed`` says, and rounds go on until one joins no more groups. A link that joins two groups can
    still be missed if every round misses it.
    """
    values = F.col("embedding")
    usable = (values.isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(values, lambda x: x != 0))
    good = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"),
                                        values.cast("array<double>").alias("vector"))
    different = written(good.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")),
                        "different-vectors")
    rows = different.count()
    sample = different.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    centres = {int(size): _unit(same).mean(axis=0) for size, same in sample.groupby(sample.map(len))}
    each = max(passes, passes_needed(rows, window)) if rows > window else 1

    def found(turn: int) -> DataFrame:
        return _neighbour_links(different, range(turn * each, (turn + 1) * each), centres, least, window, seed)

    groups, turn = written(components(found(0)), "vector-groups"), 1
    while rows > window:
        new = written(_between_groups(found(turn), groups), "new-links")
        if new.isEmpty():
            break
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups, turn = written(components(known.unionByName(new)), "vector-groups"), turn + 1

    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / window).cast("int").alias("parts"))
    members = (different.join(groups.withColumnRenamed("node", "vec_id"), "vec_id").join(sizes, "component")
               .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("component", "vec_id", "vector", "copies", "part", F.least("part", "other").alias("i"),
                       F.greatest("part", "other").alias("j")))
    counts = (members.groupBy("component", "i", "j").applyInPandas(_count_links(least), "vec_id long, n long")
              .groupBy("vec_id").agg(F.sum("n").alias("n")))
    linked = (different.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").join(counts, "vec_id", "left")
              .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(good.join(linked, "vector").drop("vector"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """How many near copies each embedding has, and the group it belongs to."""
    return link_vectors(read_table(spark, root, "embeddings"))
