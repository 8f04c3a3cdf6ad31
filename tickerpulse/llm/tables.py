"""Shared pieces of the text operators: row keys, written intermediates and key-sorted streams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.sources.store import workspace


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's values; nulls count as values, so no row lacks a key."""
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters unchanged."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage: what follows survives the loss of any executor without redoing ``df``.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that needs much more memory than its input."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def whole_keys(frames: Iterable[pd.DataFrame], key: str, least: int = 1) -> Iterator[pd.DataFrame]:
    """Frames of ``least`` rows or more from a stream sorted by ``key``; no key is split over two."""
    held: list[pd.DataFrame] = []
    rows = 0
    for frame in frames:
        if not len(frame):
            continue
        values = frame[key].to_numpy()
        if rows >= least and held[-1][key].iat[-1] != values[0]:
            yield pd.concat(held, ignore_index=True)
            held, rows = [], 0
        cut = int((values == values[-1]).argmax())
        if cut and rows + cut >= least:
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held, rows, frame = [], 0, frame.iloc[cut:]
        held.append(frame)
        rows += len(frame)
    if held:
        yield pd.concat(held, ignore_index=True)
