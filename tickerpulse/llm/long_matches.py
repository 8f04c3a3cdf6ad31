"""Remove byte strings that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.repeats import Windows, merge_spans, repeated_spans
from tickerpulse.llm.tables import row_key
from tickerpulse.sources.tables import read_table

ANCHOR = 64


def remove_long_matches(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every ``length``-byte string that starts at two places or more out of the texts.

    Takes ``doc_id`` and ``text``; other columns are ignored. Texts are UTF-8 bytes, null is
    an empty text, and no string crosses documents. All its copies go, the first included, and
    strings are judged on the input. Returns one row per input row: ``doc_id``, ``kept`` (the
    remaining bytes, which may split a character), ``n_bytes``, ``n_removed`` and ``n_spans``
    (removed runs). Rows that repeat a document count as copies of it.
    """
    what = Windows(words=False, length=length, anchor=min(ANCHOR, length), earlier=False)
    docs = docs.select("doc_id", "text").withColumn("key", row_key("doc_id", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, runs = (text or "").encode("utf-8", "surrogatepass"), merge_spans(found)
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[0::2], edges[1::2])))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                spans.append(len(runs))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()),
                 *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(repeated_spans(docs, what), "key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def long_match_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without its repeated 400-byte strings, as counts and a digest."""
    out = remove_long_matches(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
