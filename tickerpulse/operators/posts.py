"""Post selection and staging: latest versions, filters, projection and typing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import times

TIME_RANGES = {
    "hour": 3_600,
    "day": 86_400,
    "week": 7 * 86_400,
    "month": 30 * 86_400,
    "year": 365 * 86_400,
    "all": None,
}


def distinct_pulls(posts: DataFrame) -> DataFrame:
    """Each landed row once: rows equal in ``id`` and ``retrieved_utc`` are copies."""
    return posts.dropDuplicates(["id", "retrieved_utc"])


def visible_at(posts: DataFrame, as_of) -> DataFrame:
    """Rows whose pull landed no later than ``as_of`` (a clock value or micros Column)."""
    return posts.where(times.instant_micros(F.col("retrieved_utc")) <= times.clock(as_of))


def latest_post_versions(posts: DataFrame, as_of=None) -> DataFrame:
    """One row per post id: its most recently pulled row, optionally as of ``as_of``.

    A grouped ``max_by`` keeps one row per id with partial aggregation before the
    shuffle, so repeated pulls of a post collapse map-side.
    """
    cols = posts.columns
    if as_of is not None:
        posts = visible_at(posts, as_of)
    latest = (posts.groupBy("id")
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("retrieved_utc")).alias("r")))
    return latest.select(*[F.col("r")[c].alias(c) for c in cols])


def latest_pulls(posts: DataFrame) -> DataFrame:
    """``id`` and ``retrieved_utc`` of each post's last pull."""
    return posts.groupBy("id").agg(F.max("retrieved_utc").alias("retrieved_utc"))


def self_posts(posts: DataFrame) -> DataFrame:
    """Text posts only (``is_self`` true), every other column unchanged."""
    return posts.where(F.col("is_self"))


def drop_stickied(df: DataFrame, col: str = "stickied") -> DataFrame:
    """Rows that are not pinned; a null flag counts as not pinned."""
    return df.where(~F.coalesce(F.col(col), F.lit(False)))


def check_time_range(time_range: str) -> int | None:
    """The span in seconds of a search time range, or None for ``all``."""
    if time_range not in TIME_RANGES:
        raise ValueError(f"unknown time_range {time_range!r}; expected one of {sorted(TIME_RANGES)}")
    return TIME_RANGES[time_range]


def in_time_range(created_seconds: Column, time_range: str, as_of) -> Column:
    """``as_of - span < created <= as_of`` on epoch seconds; ``all`` is always true."""
    span = check_time_range(time_range)
    if span is None:
        return F.lit(True)
    as_of_s = times.clock(as_of).cast("double") / F.lit(float(times.MICROS_PER_SECOND))
    return (created_seconds > as_of_s - F.lit(float(span))) & (created_seconds <= as_of_s)


def within_time_range(posts: DataFrame, time_range: str, as_of) -> DataFrame:
    """Posts created inside a search time range ending at ``as_of``.

    With a literal clock the bounds are constants on the raw ``created_utc`` column, so
    the range reaches the Parquet scan as a pushed filter.
    """
    return posts.where(in_time_range(F.col("created_utc"), time_range, as_of))


def project_posts(posts: DataFrame) -> DataFrame:
    """Flatten and rename landed fields into the staging columns (counts still BIGINT)."""
    return posts.select(
        F.col("id").alias("post_id"),
        F.col("created_utc"),
        F.col("title"),
        F.col("selftext").alias("text"),
        F.col("ups").alias("upvote"),
        F.col("downs").alias("downvote"),
        F.col("num_comments").alias("comments"),
        F.col("subreddit.display_name").alias("subreddit"),
        F.col("permalink"),
        F.col("author.name").alias("author_name"),
    )


def ansi_int(v: Column, name: str) -> Column:
    """Cast a count to INT, failing on values outside the INT range (never wrapping).

    The explicit range check keeps the failure even where ANSI casts are disabled.
    """
    return (F.when(v.isNull() | v.between(-2_147_483_648, 2_147_483_647), v)
            .otherwise(F.raise_error(F.concat(F.lit(f"{name} does not fit INT: "), v.cast("string"))))
            .cast("int"))


def conform(df: DataFrame) -> DataFrame:
    """Cast flattened posts to the staging types, in place.

    ``created_utc`` becomes the UTC wall time of its epoch seconds (TIMESTAMP_NTZ); the
    counts become INT and a value outside the INT range fails the job. Other columns,
    and their order, are unchanged.
    """
    typed = {
        "created_utc": lambda: times.epoch_to_timestamp(F.col("created_utc")),
        "upvote": lambda: ansi_int(F.col("upvote"), "upvote"),
        "downvote": lambda: ansi_int(F.col("downvote"), "downvote"),
        "comments": lambda: ansi_int(F.col("comments"), "comments"),
    }
    return df.select(*[(typed[c]() if c in typed else F.col(c)).alias(c) for c in df.columns])


def post_versions(posts: DataFrame) -> DataFrame:
    """One row for each stretch of successive pulls in which a post's content stayed the same.

    Content is title, body, author name and whether the post is pinned. ``valid_from`` is the stretch's first pull and
    ``valid_to`` the next stretch's, null for the last; ``ups`` and ``num_comments`` are those of its last pull. All
    steps share one partitioning and order of the pulls.
    """
    order = Window.partitionBy("id").orderBy("retrieved_utc")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts, state = F.struct("ups", "num_comments"), F.struct("title", "selftext", "author_name", "stickied")
    pulls = (posts.select("id", "retrieved_utc", "title", "selftext", F.col("author.name").alias("author_name"), "stickied",
                          "ups", "num_comments")
             .withColumn("before", F.lag("retrieved_utc").over(order)).where("before is null or before < retrieved_utc")
             .withColumns({"place": F.row_number().over(order), "pulls": F.count(F.lit(1)).over(whole),
                           "was": F.lag(state).over(order), "last_counts": F.last(counts).over(whole),
                           "counts_before": F.lag(counts).over(order)}))
    changes = pulls.where((F.col("place") == 1) | ~state.eqNullSafe(F.col("was")))
    rows = changes.withColumns({"valid_to": F.lead("retrieved_utc").over(order), "next_place": F.lead("place").over(order),
                                "counts": F.coalesce(F.lead("counts_before").over(order), "last_counts")})
    return rows.select("id", F.col("retrieved_utc").alias("valid_from"), "valid_to", "title", "selftext", "author_name", "stickied",
                       (F.coalesce("next_place", F.col("pulls") + 1) - F.col("place")).cast("long").alias("n_pulls"),
                       "counts.ups", "counts.num_comments")
