"""Declared schemas of every table the jobs read or write.

Column names and order follow the tables the downstream consumers already use; in
particular ``divident_amt`` keeps its historical spelling.
"""

from __future__ import annotations

from pyspark.sql import types as T

POSTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("ups", T.LongType()),
    T.StructField("downs", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("subreddit", T.StructType([T.StructField("display_name", T.StringType())])),
    T.StructField("permalink", T.StringType()),
    T.StructField("author", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("stickied", T.BooleanType()),
    T.StructField("is_self", T.BooleanType()),
    T.StructField("retrieved_utc", T.TimestampType()),
])

PRICE_BARS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_utc", T.TimestampType()),
    T.StructField("bar_date", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("adjusted_close", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("dividend_amount", T.StringType()),
    T.StructField("split_coefficient", T.StringType()),
])

RUN_REQUESTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("requested_utc", T.TimestampType()),
    T.StructField("conf", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("std_dev", T.DoubleType()),
    T.StructField("ratings", T.ArrayType(T.IntegerType())),
])

LEMMAS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("pos", T.StringType()),
])

WORD_LISTS = T.StructType([
    T.StructField("list", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

SOURCE_TABLES = {
    "posts": POSTS,
    "price_bars": PRICE_BARS,
    "run_requests": RUN_REQUESTS,
    "watchlist": WATCHLIST,
    "lexicon": LEXICON,
    "lemmas": LEMMAS,
    "word_lists": WORD_LISTS,
}

# Flattened posts, before and after typing (the staging columns).
PROJECTED = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("upvote", T.LongType()),
    T.StructField("downvote", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("author_name", T.StringType()),
])

CONFORMED = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("created_utc", T.TimestampNTZType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("upvote", T.IntegerType()),
    T.StructField("downvote", T.IntegerType()),
    T.StructField("comments", T.IntegerType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("author_name", T.StringType()),
])

STAGED = T.StructType(CONFORMED.fields + [
    T.StructField("stock", T.StringType()),
    T.StructField("saved_dt_utc", T.TimestampNTZType()),
    T.StructField("title_cleaned", T.StringType()),
    T.StructField("text_cleaned", T.StringType()),
])

SCORE_FIELDS = ["neg", "neut", "pos", "compound"]

SCORED = T.StructType(STAGED.fields + [T.StructField(c, T.DoubleType()) for c in SCORE_FIELDS])

# The scored history as stored: partitioned by the calendar date of saved_dt_utc.
HISTORY = T.StructType(SCORED.fields + [T.StructField("load_date", T.DateType())])

DAILY_SENTIMENT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("post_date", T.DateType()),
    T.StructField("posts", T.LongType()),
    T.StructField("upvotes", T.LongType()),
    T.StructField("downvotes", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("negative", T.DoubleType()),
    T.StructField("positive", T.DoubleType()),
    T.StructField("compound", T.DoubleType()),
])

PRICES = T.StructType([
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("divident_amt", T.DoubleType()),
    T.StructField("split_coef", T.DoubleType()),
    T.StructField("ticker", T.StringType()),
])


def names(schema: T.StructType) -> list[str]:
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]
