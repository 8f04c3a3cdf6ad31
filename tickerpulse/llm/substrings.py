"""Remove passages that an earlier document already has.

Passages are found as repeated windows of words, see :mod:`tickerpulse.llm.repeats`: documents fall into phrases at
places that their content picks, equal phrases are matched by hash over the whole corpus, and phrases that differ around
the same place are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import sequences
from tickerpulse.llm.repeats import Windows, merge_spans, repeated_spans
from tickerpulse.llm.tables import row_key
from tickerpulse.sources.tables import read_table

ANCHOR = 8
COUNTS = ("n_words", "n_removed")


def remove_copied_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove each word inside ``length`` consecutive words that also start in an earlier document.

    Words are what space and ``\\t \\n \\v \\f \\r`` separate, compared unchanged. Earlier means a
    smaller ``doc_id``; a null id comes last. Passages are judged on the input. Returns all
    columns of ``docs`` with the words cut out of ``text`` (the white space around them stays;
    texts without such passages, null ones included, are unchanged), and the counts ``n_words``
    and ``n_removed``, which replace columns of those names.
    """
    what = Windows(words=True, length=length, anchor=min(ANCHOR, length), earlier=True)
    key = "passage_key"
    while key in docs.columns:
        key += "_"
    docs = docs.drop(*COUNTS).withColumn(key, row_key("doc_id", "text"))
    spans = repeated_spans(docs.select(F.col(key).alias("key"), "doc_id", "text"), what)
    joined = docs.join(spans.select(F.col("key").alias(key), F.col("spans").alias(f"{key}spans")), key, "left")
    columns = [c for c in docs.columns if c != key]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text").to_pylist(), batch.column(f"{key}spans").to_pylist()
            total, removed = [0] * len(texts), [0] * len(texts)
            for a, b in sequences.chunks(texts):
                _, bounds, begin, end, data = sequences.words(texts[a:b])
                starts = sequences.join_texts(texts[a:b])[1]
                for i in range(a, b):
                    first, last = bounds[i - a], bounds[i - a + 1]
                    total[i] = int(last - first)
                    runs = merge_spans(found[i])
                    if runs:
                        removed[i] = sum(y - x for x, y in runs)
                        edges = [starts[i - a], *(p for x, y in runs for p in (begin[first + x], end[first + y - 1])),
                                 starts[i - a + 1] - 1]
                        texts[i] = b"".join(data[x:y].tobytes() for x, y in zip(edges[0::2], edges[1::2])).decode(
                            "utf-8", "surrogatepass")
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns]
                + [pa.array(total, pa.int64()), pa.array(removed, pa.int64())], names=[*columns, *COUNTS])

    schema = docs.select(*columns).schema.add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(cut, schema)


def copied_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier ones, as counts and a digest."""
    out = remove_copied_passages(read_table(spark, root, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
