"""Forum search over landed posts: sort keys, top-n and per-ticker top-n."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numeric import hot_score

SORT_METHODS = ("new", "top", "comments", "hot", "relevance")


def check_sort_method(sort_method: str, allow_relevance: bool = True) -> str:
    """Validate a sort option; ``relevance`` needs a ticker and can be refused."""
    allowed = SORT_METHODS if allow_relevance else tuple(m for m in SORT_METHODS if m != "relevance")
    if sort_method not in allowed:
        raise ValueError(f"unknown sort_method {sort_method!r}; expected one of {list(allowed)}")
    return sort_method


def check_limit(limit) -> int:
    """A search limit must be an integer of at least 1; there is no upper bound."""
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 1:
        raise ValueError(f"limit must be an integer >= 1, got {limit!r}")
    return limit


def sort_key(sort_method: str) -> Column:
    """The descending sort key of a search option, as a double.

    ``relevance`` reads ``title_mentions`` and ``body_mentions`` from the row.
    """
    score = F.col("ups") - F.col("downs")
    keys = {
        "new": F.col("created_utc"),
        "top": score,
        "comments": F.col("num_comments"),
        "hot": hot_score(score, F.col("created_utc")),
        "relevance": F.lit(2) * F.col("title_mentions") + F.col("body_mentions"),
    }
    return keys[check_sort_method(sort_method)].cast("double")


def sort_key_by_name(method: Column) -> Column:
    """The sort key chosen per row by a string column holding the option name."""
    score = F.col("ups") - F.col("downs")
    return (F.when(method == "new", F.col("created_utc"))
            .when(method == "top", score.cast("double"))
            .when(method == "comments", F.col("num_comments").cast("double"))
            .when(method == "hot", hot_score(score, F.col("created_utc")))
            .when(method == "relevance",
                  (F.lit(2) * F.col("title_mentions") + F.col("body_mentions")).cast("double")))


def top_n(df: DataFrame, key: Column, limit: int, id_col: str = "id") -> DataFrame:
    """The first ``limit`` rows by ``key`` descending, ties by id ascending, ranked 1..n.

    A global row_number over a literal ordering becomes a sort with a limit; Spark plans
    it as a top-k (partial per partition, then final), not a full sort.
    """
    check_limit(limit)
    ranked = df.withColumn("sort_key", key)
    top = ranked.orderBy(F.col("sort_key").desc(), F.col(id_col).asc()).limit(limit)
    w = Window.orderBy(F.col("sort_key").desc(), F.col(id_col).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_n_per_group(df: DataFrame, group: list[str], key: Column, limit, id_col: str = "id") -> DataFrame:
    """The first ``limit`` rows per group by ``key`` descending, ties by id, with rank.

    ``limit`` is an int or a Column (per-group limits). With a literal limit Spark adds a
    partial ``WindowGroupLimit`` before the shuffle, so a hot group sends at most
    ``limit`` rows per map partition.
    """
    w = Window.partitionBy(*group).orderBy(key.desc(), F.col(id_col).asc())
    lim = F.lit(check_limit(limit)) if isinstance(limit, int) else limit
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= lim)
