"""Store the token ids of a corpus bit-packed, in document order, with random access.

A store is a folder with two Parquet tables. ``blocks`` holds runs of whole documents: ``shard``
(order of the file), ``start`` (ids before the block in its shard), ``doc_ids``, ``lengths`` and
``bits``, every id in ``width`` bits, lowest bit first. ``shards`` holds ``shard``, ``base`` (ids in
all shards before it) and ``width``. Id ``i`` of a block sits at bit ``i * width``, so any range is
read without unpacking what stands before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerpulse.llm.tokens import encoder, shared_encoder, tokenizer_json
from tickerpulse.sources.store import workspace
from tickerpulse.sources.tables import read_table

END = 2
BLOCK_IDS = 65_536
BLOCKS = "shard int, start long, doc_ids array<long>, lengths array<long>, bits binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each."""
    if width == 16:
        return ids.astype("<u2").tobytes()
    signs = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(signs, bitorder="little").tobytes()


def unpack(bits: bytes, width: int, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (not included) of a packed block."""
    a, b = first * width, last * width
    part = np.frombuffer(bits, np.uint8, (b + 7) // 8 - a // 8, a // 8)
    if width == 16:
        return part.view("<u2").astype(np.uint32)
    signs = np.unpackbits(part, bitorder="little")[a % 8:a % 8 + b - a].reshape(-1, width)
    out = np.zeros((last - first, 32), dtype=np.uint8)
    out[:, :width] = signs
    return np.packbits(out, axis=1, bitorder="little").view("<u4").ravel()


def write_ids(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = END) -> str:
    """Encode ``text`` of each row, add the id ``end``, and write the ids to a new store at ``path``.

    Documents are stored in ascending ``doc_id``, null first; rows that repeat an id each count.
    Null and empty texts have the end id alone. Other columns are ignored.
    """
    spark, json = docs.sparkSession, tokenizer_json(tokenizer)
    shared = shared_encoder(spark, json)

    from tokenizers import Tokenizer
    width = max(1, (max(Tokenizer.from_str(json).get_vocab_size(), end + 1) - 1).bit_length())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, start = [], 0, 0

        def block() -> pa.RecordBatch:
            ids, parts = zip(*held)
            return pa.RecordBatch.from_pylist(
                [{"shard": shard, "start": start, "doc_ids": list(ids), "lengths": [len(p) for p in parts],
                  "bits": pack(np.concatenate(parts), width)}],
                pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("lengths", pa.list_(pa.int64())), ("bits", pa.binary())]))

        shard = 0
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                shard = part.column("shard")[0].as_py()
                for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                       encoder(shared).encode(part.column("text").to_pylist())):
                    held.append((doc_id, np.append(ids, np.uint32(end))))
                    size += len(ids) + 1
                    if size >= BLOCK_IDS:
                        yield block()
                        held, start, size = [], start + size, 0
        if held:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("shard", F.spark_partition_id()).mapInArrow(blocks, BLOCKS)
     .write.parquet(f"{path}/blocks"))
    sizes = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("shard")
             .agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids")))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"), F.lit(width).alias("width"))
     .write.parquet(f"{path}/shards"))
    return path


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema("shard int, base long, width int").parquet(f"{path}/shards")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ends = np.cumsum([0, *block["lengths"]])
                ids = unpack(block["bits"], block["width"], 0, int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(ends[:-1] + block["base"] + block["start"]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    names=["doc_id", "start", "ids"])

    # One row for each file of the store: far below any broadcast limit.
    return (spark.read.schema(BLOCKS).parquet(f"{path}/blocks").join(F.broadcast(shards), "shard")
            .mapInArrow(documents, "doc_id long, start long, ids binary"))


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (not included) of the whole store; only the blocks that hold them are read."""
    shards = spark.read.schema("shard int, base long, width int").parquet(f"{path}/shards")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    first = F.col("base") + F.col("start")
    found = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks").join(F.broadcast(shards), "shard")
             .select(first.alias("first"), size.alias("size"), "width", "bits")
             .where((F.col("first") < stop) & (F.col("first") + F.col("size") > start)).orderBy("first").collect())
    parts = [unpack(r["bits"], r["width"], max(start - r["first"], 0), min(stop - r["first"], r["size"])) for r in found]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)


def stored_id_report(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from a store of all documents."""
    path = write_ids(read_table(spark, root, "documents"), workspace(spark, "packed-ids"))
    return read_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
