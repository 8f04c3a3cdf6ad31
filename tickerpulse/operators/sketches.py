"""Approximate aggregates for dashboards: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_daily(mentions_by_post: DataFrame, log_size: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct posts per (ticker, post_date).

    The sketch has ``2 ** log_size`` registers: few posts are counted exactly, and many
    within 10% with overwhelming probability, in a few KB.
    """
    return (mentions_by_post.groupBy("ticker", "post_date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", log_size)).cast("double").alias("est_posts")))


def compound_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ticker: exact row count and approximate median and 90th percentile of compound.

    ``percentile_approx`` with ``accuracy`` A has rank error at most n / A.
    """
    return (history.groupBy(F.col("stock").alias("ticker"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.percentile_approx("compound", [0.5, 0.9], accuracy).alias("q"))
            .select("ticker", "n_rows", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90")))


def heavy_hitters(terms: DataFrame, support: float = 0.005, col: str = "term") -> DataFrame:
    """Terms with count at least ``support`` of all terms, from a two-level aggregation.

    Counts are combined map-side before the shuffle (partial aggregation), so a hot
    term sends one partial count per map partition; the threshold is a scalar
    subquery on the sum of these counts.
    """
    counts = terms.groupBy(col).agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(support) * total).select(col, "est_count")
