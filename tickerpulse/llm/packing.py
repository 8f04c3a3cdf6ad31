"""Pack documents into training sequences of a fixed length, cutting only what is longer.

Best-fit decreasing takes the longest piece first and puts it into the fullest sequence that still
has room. How full each sequence gets depends only on how many pieces there are of each length, so
the plan is made from that histogram, which has no more rows than a sequence has tokens, for any
number of documents. Pieces then find their places by their number among those of their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerpulse.llm.tables import written
from tickerpulse.llm.tokens import encoder, shared_encoder, tokenizer_json
from tickerpulse.sources.tables import read_table

CAPACITY = 1024
END = 2
PIECE = "doc_id long, piece int, start long, length long, ids binary"
#: Groups into which the pieces of one length are split for numbering.
SALTS = 1_024


class TightestFit:
    """A segment tree over remaining capacities that finds the fullest open bins with room.

    Leaf ``r`` holds the runs of bins ``(first bin, number)`` that have room for ``r`` more tokens.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]
        self.open = [0] * (2 * self.size)

    def _update(self, room: int) -> None:
        node = room + self.size
        self.open[node] = len(self.runs[room])
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] + self.open[2 * node + 1]

    def add(self, room: int, first: int, bins: int) -> None:
        if bins and room:
            self.runs[room].append((first, bins))
            self._update(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._update(room)
        return run

    def find(self, length: int) -> int | None:
        """The smallest remaining capacity of ``length`` or more that an open bin has."""
        node = length + self.size
        while not self.open[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.size


def plan_bins(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit decreasing for ``histogram[length]`` pieces of each length.

    Each row places ``pieces`` pieces of one ``length``, from number ``first`` on: ``each`` of them in
    a row in every bin from ``bin`` on, the first at ``offset``.
    """
    tree, rows, bins = TightestFit(capacity), [], 0
    for length in sorted(histogram, reverse=True):
        first, left = 0, histogram[length]
        while left:
            room = tree.find(length)
            if room is None:
                room, each = capacity, capacity // length
                start, count = bins, -(-left // each)
                bins += count
            else:
                start, count = tree.take(room)
                each = room // length
            full = min(count, left // each)
            if full:
                rows.append((length, first, full * each, each, start, capacity - room))
                tree.add(room - each * length, start, full)
                first, left = first + full * each, left - full * each
            if full < count and left:
                rows.append((length, first, left, left, start + full, capacity - room))
                tree.add(room - left * length, start + full, 1)
                full, left = full + 1, 0
            tree.add(room, start + full, count - full)
    return pd.DataFrame(rows, columns=["length", "first", "pieces", "each", "bin", "offset"], dtype="int64")


def cut_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, end: int = END) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document is the ids of ``text`` and the id ``end``; null is an empty text. Longer documents are
    cut from their end on into pieces of ``capacity`` ids, so that only the first may be shorter.
    ``ids`` are little-endian unsigned 32-bit integers. Other columns are ignored.
    """
    shared = shared_encoder(docs.sparkSession, tokenizer_json(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                       encoder(shared).encode(part.column("text").to_pylist())):
                    ids = np.append(ids, np.uint32(end))
                    edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, ids[a:b].tobytes())
                             for k, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]
                columns = zip(*rows)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                                 names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces by their ``length`` (1 to ``capacity``): adds ``sequence_id`` and ``offset``.

    Needs ``doc_id``, ``piece`` and ``length``; other columns are kept, and columns of the added names
    are replaced. Pieces fill a sequence without gaps from offset 0. ``pieces`` is computed once.
    """
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    salted = pieces.select("*", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).alias("salt_"))
    # At most capacity x SALTS rows, whatever the number of pieces.
    counts = salted.groupBy("length", "salt_").agg(F.count(F.lit(1)).alias("n_"))
    before = Window.partitionBy("length").orderBy("salt_").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "salt_", F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("before_"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_bins(histogram, capacity)
    keys = plan["length"].to_numpy() * (1 << 48) + plan["first"].to_numpy()
    values = {c: plan[c].to_numpy() for c in ("first", "each", "bin", "offset", "length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys_sorted, length.to_numpy() * (1 << 48) + number.to_numpy(), side="right") - 1
        row = order[row]
        nth = number.to_numpy() - values["first"][row]
        return pd.DataFrame({"sequence_id": values["bin"][row] + nth // values["each"][row],
                             "offset": values["offset"][row] + nth % values["each"][row] * length.to_numpy()})

    order = np.argsort(keys, kind="stable")
    keys_sorted = keys[order]
    within = Window.partitionBy("length", "salt_").orderBy("doc_id", "piece")
    numbered = (salted.withColumn("nth_", F.row_number().over(within) - 1).join(starts, ["length", "salt_"])
                .withColumn("place_", place("length", F.col("before_") + F.col("nth_"))))
    return numbered.select(*pieces.columns, "place_.sequence_id", "place_.offset")


def packed_piece_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands among the packed sequences, with its ids' checksum."""
    pieces = cut_documents(read_table(spark, root, "documents"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
