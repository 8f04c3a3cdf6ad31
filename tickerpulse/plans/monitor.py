"""The daily watchlist monitor and its historical backfill.

A monitor run at clock ``as_of`` takes each post's latest pull not after ``as_of``,
keeps self posts, selects for every watchlist ticker the newest ``limit`` posts that
mention it (over all time), drops pinned ones after the limit, stages them with light
cleaning, and scores them.

Ranking happens on narrow ``(id, stock, created_utc)`` rows; only the winners, at most
``limit`` per ticker and run, fetch their full text, so the text work scales with the
output rather than with the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import text as tx
from tickerpulse.functions import times
from tickerpulse.operators import posts as P
from tickerpulse.operators.dims import watchlist_tickers
from tickerpulse.operators.mentions import mentioned_tickers
from tickerpulse.operators.search import check_limit
from tickerpulse.operators.sentiment import add_scores, lexicon_build
from tickerpulse.operators.tokens import normalize_columns
from tickerpulse.sources.store import materialize
from tickerpulse.schemas import CONFORMED, SCORED, names

DAY = times.MICROS_PER_DAY
BROADCAST_WINNERS_MAX = 1_000_000


def last_landing_run(posts: DataFrame) -> Column:
    """The clock of the latest daily run: the end of the last UTC landing day (micros).

    A scalar subquery, evaluated once per query.
    """
    last = F.max(times.instant_micros(F.col("retrieved_utc")))
    return posts.agg(((F.floor(last / F.lit(DAY)) + 1) * F.lit(DAY)).cast("bigint")).scalar()


def resolve_as_of(posts: DataFrame, as_of) -> Column:
    """A run clock as a micros Column; None means the latest daily run of the data."""
    return last_landing_run(posts) if as_of is None else times.clock(as_of)


def staged_rows(selected: DataFrame, saved_micros: Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows from selected ``posts`` rows that carry a ``stock`` column.

    Flattened and typed as in :func:`tickerpulse.operators.posts.conform`, with
    ``saved_dt_utc`` the run clock, ``title_cleaned`` the title without any exact-case
    occurrence of the row's own ticker, and ``text_cleaned`` the body with each run of
    line feeds made one space. ``extra`` columns are carried in front.
    """
    projected = selected.select(
        *extra,
        F.col("id").alias("post_id"), "created_utc", "title", F.col("selftext").alias("text"),
        F.col("ups").alias("upvote"), F.col("downs").alias("downvote"),
        F.col("num_comments").alias("comments"), F.col("subreddit.display_name").alias("subreddit"),
        "permalink", F.col("author.name").alias("author_name"), "stock",
        times.micros_to_ntz(saved_micros).alias("saved_dt_utc"))
    typed = P.conform(projected)
    return typed.select(
        *extra, *names(CONFORMED), "stock", "saved_dt_utc",
        tx.strip_ticker(F.col("title"), F.col("stock")).alias("title_cleaned"),
        tx.collapse_newlines(F.col("text")).alias("text_cleaned"))


def _winner_side(df: DataFrame, bound_rows: int) -> DataFrame:
    """Broadcast a selection whose size is bounded by construction when the bound is small."""
    return F.broadcast(df) if bound_rows <= BROADCAST_WINNERS_MAX else df


def select_newest(posts: DataFrame, watchlist: DataFrame, as_of, limit: int = 100) -> DataFrame:
    """The monitor's selection: ``posts`` rows plus ``stock`` and ``rank``, pinned kept.

    For each distinct watchlist ticker, the newest ``limit`` self posts that mention it
    (``created_utc`` descending, then id), among each post's latest pull not after
    ``as_of``. A post naming two tickers appears once per ticker.

    Tickers are matched where the posts are read, and each post's latest pull is found from
    its id and time alone, so ranking runs on narrow ``(id, pull, created, stock)`` rows. The
    winners, at most ``limit`` per ticker, fetch their full rows through a broadcast join.
    """
    check_limit(limit)
    as_of_c = resolve_as_of(posts, as_of)
    visible = P.visible_at(posts, as_of_c)
    latest = visible.groupBy("id").agg(F.max("retrieved_utc").alias("retrieved_utc"))
    narrow = (mentioned_tickers(P.self_posts(visible), watchlist, keys=["id", "retrieved_utc", "created_utc"])
              .join(latest, ["id", "retrieved_utc"]).dropDuplicates(["id", "stock"]))
    w = Window.partitionBy("stock").orderBy(F.col("created_utc").desc(), F.col("id").asc())
    ranked = narrow.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(limit))
    n_tickers = watchlist_tickers(watchlist).count()
    winners = _winner_side(ranked.select("id", "retrieved_utc", "stock", "rank"), n_tickers * limit)
    # rows equal in (id, retrieved_utc) are copies of one pull: keep one
    return posts.join(winners, ["id", "retrieved_utc"]).dropDuplicates(["id", "retrieved_utc", "stock"])


def staged_posts(posts: DataFrame, watchlist: DataFrame, as_of=None, limit: int = 100) -> DataFrame:
    """The staged rows of one monitor run (14 staging columns).

    Pinned posts are dropped after the limit, so a ticker may stage fewer than
    ``limit`` rows. An empty watchlist gives no rows.
    """
    as_of_c = resolve_as_of(posts, as_of)
    selected = P.drop_stickied(select_newest(posts, watchlist, as_of_c, limit))
    return staged_rows(selected, as_of_c)


def score_staged(staged: DataFrame, lexicon: DataFrame, lemmas: DataFrame, word_lists: DataFrame,
                 extra: tuple[str, ...] = (), normalize: bool = True) -> DataFrame:
    """Normalise ``title_cleaned`` and ``text_cleaned`` and score the raw title.

    One output row per staged row, in the 18-column history layout (after ``extra``).
    ``normalize=False`` keeps the lightly cleaned staging text, for consumers that
    only read counts and scores.
    """
    normalized = staged if not normalize else normalize_columns(
        staged, {"title_cleaned": "title_cleaned", "text_cleaned": "text_cleaned"}, word_lists, lemmas)
    scored = add_scores(normalized, lexicon_build(lexicon), word_lists, "title")
    return scored.select(*extra, *names(SCORED))


def watchlist_monitor(posts: DataFrame, watchlist: DataFrame, lexicon: DataFrame, lemmas: DataFrame,
                      word_lists: DataFrame, as_of=None, limit: int = 100) -> DataFrame:
    """Scored rows of one daily monitor run (the rows appended to the history)."""
    return score_staged(staged_posts(posts, watchlist, as_of, limit), lexicon, lemmas, word_lists)


# ---------------------------------------------------------------------------------
# Backfill: the monitor replayed at the end of every landing day.
# ---------------------------------------------------------------------------------

def _versions(rows: DataFrame) -> DataFrame:
    """Narrow post versions with the run days each one is current for.

    A pull landing at ``r`` is visible to the run of day ``d`` when ``(d + 1) * DAY >= r``,
    i.e. from day ``ceil(r / DAY) - 1``. It stays current until the next pull of the
    post becomes visible. Versions superseded before any run are dropped.
    """
    r = times.instant_micros(F.col("retrieved_utc"))
    v = rows.select("id", "created_utc", "is_self", "retrieved_utc",
                    r.alias("r_us"), (F.ceil(r / F.lit(DAY)) - 1).cast("bigint").alias("start"))
    w = Window.partitionBy("id").orderBy("r_us")
    v = v.withColumn("end", F.lead("start").over(w) - 1)
    return v.where(F.col("end").isNull() | (F.col("end") >= F.col("start")))


def backfill_selection(posts: DataFrame, watchlist: DataFrame, limit: int = 100,
                       window_target: float = 1.0, since: int | None = None) -> DataFrame:
    """Winners of every replayed run: ``(day, stock, id, r_us, rank)``.

    ``day`` is a landing day number; the run's clock is the end of that day. With ``since``, only runs
    from that day on are replayed.

    Expanding every candidate into every later run would grow with history length
    times posts. Instead each candidate is expanded only until a lower bound on the
    ticker's ``limit``-th newest creation time passes it:

    1. *Stable* candidates (every version mentions the ticker and is a self post) are
       candidates from their arrival on, forever.
    2. For each run, the ``limit``-th newest creation time among stable candidates that
       arrived in a trailing window of L_T days is a lower bound on the true cut-off;
       L_T is sized per ticker so the window holds about ``window_target * limit``
       arrivals. Its running maximum over runs is still a lower bound and is monotone.
    3. A candidate created before that bound at some run can never return, so its
       expansion stops there. The bound is found with an equi-join on creation-day
       buckets, not a range join.

    The final per-run ranking over the pruned expansion is exact.
    """
    check_limit(limit)
    # Tickers are matched where the posts are read, so that copies of a pull are dropped without shuffling text.
    pull = ["id", "retrieved_utc"]
    rows = P.distinct_pulls(posts.select(*pull, "created_utc", "is_self"))
    versions = _versions(rows)
    runs = (rows.select(times.day_number(times.instant_micros(F.col("retrieved_utc"))).alias("day"))
            .distinct())
    span = runs.agg((F.max("day") - F.min("day") + 1).alias("span")).scalar()
    first_start = F.col("start")
    if since is not None:
        runs, first_start = runs.where(F.col("day") >= since), F.greatest("start", F.lit(since))
    runs_b = F.broadcast(runs)  # one row per landing day: bounded by the calendar span

    mentions = mentioned_tickers(posts, watchlist, keys=pull).distinct()
    cand = materialize(versions.where(F.col("is_self")).join(mentions, pull)
                       .select("stock", "id", "created_utc", "r_us", "start", "end"))
    versions = materialize(versions.select("id", "start"))
    runs = materialize(runs)

    # 1. stable candidates: as many candidate versions as the post has versions
    n_versions = versions.groupBy("id").agg(F.count(F.lit(1)).alias("n_v"))
    stable = (cand.groupBy("stock", "id")
              .agg(F.count(F.lit(1)).alias("n_c"), F.min("start").alias("arrival"),
                   F.max("created_utc").alias("created_utc"))
              .join(n_versions, "id").where(F.col("n_c") == F.col("n_v"))
              .select("stock", "id", "created_utc", "arrival"))

    # 2. per-ticker trailing window length and the per-run lower bound
    per_ticker = (stable.groupBy("stock").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("L", F.least(span, F.greatest(F.lit(1).cast("bigint"), F.ceil(
                      F.lit(float(window_target * limit)) * span / F.col("n")).cast("bigint")))))
    expanded = (stable.join(F.broadcast(per_ticker.select("stock", "L")), "stock")
                .select("stock", "id", "created_utc",
                        F.explode(F.sequence(F.col("arrival"), F.col("arrival") + F.col("L") - 1)).alias("day"))
                .join(runs_b, "day"))
    wk = Window.partitionBy("stock", "day").orderBy(F.col("created_utc").desc(), F.col("id").asc())
    kth = (expanded.withColumn("rk", F.row_number().over(wk)).where(F.col("rk") <= F.lit(limit))
           .where(F.col("rk") == F.lit(limit)).select("stock", "day", F.col("created_utc").alias("theta")))
    wt = Window.partitionBy("stock").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bound = kth.withColumn("theta", F.max("theta").over(wt))
    wp = Window.partitionBy("stock").orderBy("day")
    steps = (bound.withColumn("prev", F.lag("theta").over(wp))
             .where(F.col("prev").isNull() | (F.col("theta") > F.col("prev")))
             .select("stock", F.col("day").alias("kill_day"), F.col("prev").alias("lo"), F.col("theta").alias("hi")))
    first = steps.where(F.col("lo").isNull()).select("stock", F.col("kill_day").alias("first_kill"),
                                                     F.col("hi").alias("first_hi"))
    bucket = F.floor(F.col("created_utc") / F.lit(86_400.0)).cast("bigint")
    step_buckets = (steps.where(F.col("lo").isNotNull())
                    .select("stock", "kill_day", "lo", "hi",
                            F.explode(F.sequence(F.floor(F.col("lo") / F.lit(86_400.0)).cast("bigint"),
                                                 F.floor(F.col("hi") / F.lit(86_400.0)).cast("bigint")))
                            .alias("bucket")))

    # 3. kill day of each candidate, then its pruned expansion into runs
    keyed = cand.withColumn("bucket", bucket)
    matches = (keyed.join(step_buckets, ["stock", "bucket"])
               .where((F.col("created_utc") >= F.col("lo")) & (F.col("created_utc") < F.col("hi")))
               .select("stock", "id", "r_us", "kill_day"))
    with_step = (keyed.join(matches, ["stock", "id", "r_us"], "left")
                 .join(first, "stock", "left"))
    kill = (F.when(F.col("first_hi").isNotNull() & (F.col("created_utc") < F.col("first_hi")), F.col("first_kill"))
            .otherwise(F.col("kill_day")))
    last_day = F.when(kill.isNull(), F.col("end")).otherwise(
        F.when(F.col("end").isNull(), kill - 1).otherwise(F.least(F.col("end"), kill - 1)))
    max_day = runs.agg(F.max("day")).scalar()
    last_day = F.coalesce(last_day, max_day)
    exp = (with_step.select("stock", "id", "created_utc", "r_us", first_start.alias("start"), last_day.alias("last"))
           .where(F.col("last") >= F.col("start"))
           .select("stock", "id", "created_utc", "r_us", F.explode(F.sequence("start", "last")).alias("day"))
           .join(runs_b, "day"))
    wr = Window.partitionBy("stock", "day").orderBy(F.col("created_utc").desc(), F.col("id").asc())
    return (exp.withColumn("rank", F.row_number().over(wr).cast("int")).where(F.col("rank") <= F.lit(limit))
            .select("day", "stock", "id", "r_us", "rank"))


def score_versions(rows: DataFrame, used: DataFrame, lexicon: DataFrame, lemmas: DataFrame,
                   word_lists: DataFrame, normalize: bool = True) -> DataFrame:
    """Staged and scored columns of each used ``(stock, id, r_us)`` post version, once.

    ``rows`` are landed posts with ``r_us``; copies count once and pinned versions are dropped. The result
    has ``r_us`` and the history columns with a placeholder ``saved_dt_utc``, which
    :func:`attach_runs` fills per run.
    """
    versions = P.drop_stickied(rows.join(used, ["id", "r_us"]).dropDuplicates(["id", "r_us", "stock"]))
    staged = staged_rows(versions, F.lit(0).cast("bigint"), extra=("r_us",))
    return score_staged(staged, lexicon, lemmas, word_lists, extra=("r_us",), normalize=normalize)


def attach_runs(winners: DataFrame, scored: DataFrame, saved_micros: Column,
                extra: tuple[str, ...] = (), same: tuple[str, ...] = ()) -> DataFrame:
    """Join narrow per-run winners to their scored versions and stamp each run's clock.

    The wide scored versions are shuffled once each; the many run rows that reuse a
    version only move their narrow keys. ``same`` names columns of both sides that tell
    apart versions scored at different times.
    """
    keyed = winners.select(*extra, *same, F.col("id").alias("post_id"), "r_us", "stock",
                           saved_micros.alias("_saved"))
    joined = keyed.join(scored.drop("saved_dt_utc"), [*same, "post_id", "r_us", "stock"])
    cols = [times.micros_to_ntz(F.col("_saved")).alias("saved_dt_utc") if c == "saved_dt_utc" else F.col(c)
            for c in names(SCORED)]
    return joined.select(*extra, *cols)


def monitor_backfill(posts: DataFrame, watchlist: DataFrame, lexicon: DataFrame, lemmas: DataFrame,
                     word_lists: DataFrame, limit: int = 100, normalize: bool = True,
                     since: int | None = None) -> DataFrame:
    """The scored history as if the monitor had run at the end of every landing day (from day ``since`` on).

    One row per (run, ticker, post), with that run's pull of the post; ``saved_dt_utc``
    is the run clock (the next midnight UTC). Text work runs once per distinct post
    version and ticker, however many runs select it. ``normalize=False`` skips text
    normalisation for consumers that only roll up counts and scores.
    """
    winners = materialize(backfill_selection(posts, watchlist, limit, since=since))
    rows = posts.withColumn("r_us", times.instant_micros(F.col("retrieved_utc")))
    used = winners.select("stock", "id", "r_us").distinct()
    scored = score_versions(rows, used, lexicon, lemmas, word_lists, normalize)
    return attach_runs(winners, scored, (F.col("day") + 1) * F.lit(DAY))
