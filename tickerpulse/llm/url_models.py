"""Judge URLs by rules, and by how they read where no rule fits.

Two character models learn from the URLs that rules accept and reject. In each, the chance of a
character depends on up to ``ORDER`` characters before it: counts of a longer context are smoothed
with the chance under the context that is one shorter. A URL's score is the mean difference of the
two log chances per character. Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerpulse.llm.tables import written
from tickerpulse.operators.dims import small_side
from tickerpulse.sources.tables import read_table

ORDER = 3
SMOOTHING = 2.0
CHARACTERS = 256
#: Grams up to which the learnt table is broadcast; a larger one is joined by shuffling.
BROADCAST_GRAMS = 500_000

#: Host and path of each rule, and its verdict.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits host and path; null fields if none does."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for h, p, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits)


def _grams(url: Column) -> Column:
    """Every character of ``url`` with 0 to ``ORDER`` characters before it; the start counts as spaces."""
    text = F.concat(F.lit(" " * ORDER), url)
    places = F.sequence(F.lit(ORDER + 1), F.length(url) + ORDER)

    def with_context(before: int) -> Column:
        return F.transform(places, lambda i: F.substr(text, i - before, F.lit(before + 1)))

    return F.flatten(F.array(*map(with_context, range(ORDER + 1))))


def learn(urls: DataFrame) -> DataFrame:
    """What each gram adds to a URL's score, from ``url`` and boolean ``accepted``.

    A gram's ``weight`` is its log chance ratio less that of the gram one shorter, so the sum over
    all known grams at a place is the ratio under the longest context known there.
    """
    counts = written(
        urls.where("length(url) > 0").select("accepted", F.explode(_grams(F.col("url"))).alias("gram"))
        .groupBy("gram").agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")),
        "url-gram-counts")
    # A context has at most one gram for each character.
    total = {c: F.sum(c).over(Window.partitionBy("context")) for c in ("yes", "no")}
    learnt, shorter = [], None
    for size in range(1, ORDER + 2):
        grams = counts.where(F.length("gram") == size).withColumn("context", F.substr("gram", F.lit(1), F.lit(size - 1)))
        grams = grams.withColumns({f"{c}_all": t for c, t in total.items()})
        if shorter is None:
            grams = grams.select("*", *[F.lit(1 / CHARACTERS).alias(f"{c}_short") for c in total])
        else:
            grams = grams.withColumn("tail", F.substr("gram", F.lit(2))).join(shorter, "tail")
        chance = {c: (F.col(c) + SMOOTHING * F.col(f"{c}_short")) / (F.col(f"{c}_all") + SMOOTHING) for c in total}
        ratio = F.log(chance["yes"] / chance["no"]) - F.log(F.col("yes_short") / F.col("no_short"))
        learnt.append(grams.select("gram", ratio.alias("weight")))
        shorter = grams.select(F.col("gram").alias("tail"), *[v.alias(f"{c}_short") for c, v in chance.items()])
    return reduce(DataFrame.unionByName, learnt)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to pages by their ``url``.

    A rule (host, path, verdict) fits its host and all subdomains where the path starts with the rule's;
    the longest rule decides. Other URLs are allowed from the score on that lies as many standard
    deviations from the mean of the accepted URLs as from that of the rejected. ``score`` is 0 for null and
    empty URLs, and for all if the rules don't both accept and reject some URL; all those are allowed.
    Other columns are kept, and columns of the added names are replaced.
    """
    added = ("host", "path", "rule", "score", "verdict")
    host, path = host_and_path(F.col("url"))
    base = pages.drop(*added).select("*", host.alias("host"), path.alias("path"))
    base = base.withColumn("match_", matching_rule(F.col("host"), F.col("path"), rules))
    rated = base.select("url", (F.col("match_.verdict") == "allow").alias("accepted")).where("length(url) > 0")
    weights = written(learn(rated.where("accepted is not null")), "url-grams")
    scores = written(
        rated.groupBy("url").agg(F.first("accepted").alias("accepted"))
        .select("url", "accepted", F.explode(_grams(F.col("url"))).alias("gram"))
        .join(small_side(weights, max_rows=BROADCAST_GRAMS), "gram")
        .groupBy("url", "accepted").agg((F.sum("weight") / F.length("url")).alias("score")), "url-scores")
    spread = {r["accepted"]: (r["mean"], r["deviation"]) for r in scores.where("accepted is not null")
              .groupBy("accepted").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("deviation")).collect()}
    if len(spread) == 2:
        (good, near), (bad, wide) = spread[True], spread[False]
        least = (good * wide + bad * near) / (near + wide) if near + wide else (good + bad) / 2
        score = F.coalesce("score", F.lit(0.0))
    else:
        least, score = 0.0, F.lit(0.0)
    judged = base.join(scores.select("url", "score"), "url", "left").withColumn("score", score)
    method = F.when((F.col("score") >= least) | (F.coalesce(F.length("url"), F.lit(0)) == 0), "allow").otherwise("block")
    return judged.select(*[c for c in pages.columns if c not in added], "host", "path", "match_.rule", "score",
                         F.coalesce("match_.verdict", method).alias("verdict"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on each page's URL, with the rule that decided it, if one did."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
