"""Small dimension tables: the watchlist and the word tables.

These tables have a fixed size that does not grow with the post history, so joins
against them broadcast. The broadcast is still guarded: ``small_side`` counts the rows
and falls back to a shuffle join above ``max_rows``.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000
#: Parts of a word table among which words are dealt by hash, so that a lookup compares few of them.
SLOTS = 4_096


def small_side(df: DataFrame, bound: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    ``bound`` is an upper bound on the row count known from the inputs (for example the
    row counts of the raw tables a lookup is derived from); without it the rows are
    counted. Above the limit the join falls back to a shuffle join.
    """
    n = df.count() if bound is None else bound
    return F.broadcast(df) if n <= max_rows else df


_COUNTS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def _count(df: DataFrame) -> int:
    """Row count of a DataFrame, remembered for that DataFrame object.

    Used only for broadcast decisions on fixed-size tables, so a count taken earlier in
    the same job is good enough.
    """
    n = _COUNTS.get(df)
    if n is None:
        n = df.count()
        _COUNTS[df] = n
    return n


def row_bound(*dfs: DataFrame) -> int:
    """Sum of row counts of source tables (cheap for Parquet scans: footers only)."""
    return sum(_count(d) for d in dfs)


def watchlist_tickers(watchlist: DataFrame) -> DataFrame:
    """Distinct non-null watchlist tickers, as column ``stock``."""
    return watchlist.select(F.col("ticker").alias("stock")).where(F.col("stock").isNotNull()).distinct()


def look_up_words(df: DataFrame, arrays: dict[str, str], table: DataFrame) -> DataFrame:
    """``df`` with the rows of ``table`` for each word of an array column, null for words it lacks.

    ``arrays`` maps each new column to an array of words. ``table`` has one row per ``word``; it reaches the tasks as
    one value, so that words are looked up inside their own row and neither texts nor words are shuffled.
    """
    slot = F.pmod(F.hash("word"), F.lit(SLOTS)).cast("bigint").alias("id")
    filled = table.groupBy(slot).agg(F.collect_list(F.struct("word", F.struct(*table.columns).alias("row"))).alias("words"))
    slots = df.sparkSession.range(SLOTS).join(filled, "id", "left").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("id", "words"))), lambda x: F.map_from_entries(x["words"])))
    for out, words in arrays.items():
        # Used once, the value is put into the expression and doesn't become a part of each row.
        df = df.withColumn("_slots", slots.scalar()).select(*df.columns, F.transform(
            words, lambda w: F.col("_slots")[F.pmod(F.hash(w), F.lit(SLOTS))][w]).alias(out))
    return df


def word_list(word_lists: DataFrame, name: str) -> DataFrame:
    """Distinct lower-cased words of one list (``stop``, ``booster`` or ``negator``)."""
    return (word_lists.where(F.col("list") == F.lit(name))
            .select(F.lower("word").alias("word")).where(F.col("word").isNotNull()).distinct())


def booster_weights(word_lists: DataFrame) -> DataFrame:
    """One weight per lower-cased booster word."""
    return (word_lists.where(F.col("list") == F.lit("booster"))
            .groupBy(F.lower("word").alias("word")).agg(F.avg("weight").alias("weight"))
            .where(F.col("word").isNotNull() & F.col("weight").isNotNull()))


def lemma_table(lemmas: DataFrame) -> DataFrame:
    """One lemma per lower-cased token: the smallest of its lemmas by code point."""
    return (lemmas.where(F.col("token").isNotNull() & F.col("lemma").isNotNull())
            .groupBy(F.lower("token").alias("token")).agg(F.min("lemma").alias("lemma")))
