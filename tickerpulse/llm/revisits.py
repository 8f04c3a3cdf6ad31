"""Resolve not-modified captures of a web archive to the full responses they stand for.

A revisit record says that a page had not changed since an earlier capture, and holds headers only. Its
content is that of the latest earlier full response of the same URL, if their validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Seconds of captures of one URL that one task puts in order.
BLOCK_SECONDS = 3_600

#: Fields that a not-modified response doesn't update: those of the connection, and those that describe how the
#: stored content is encoded (RFC 9111, 3.1 and 3.2).
NOT_UPDATED = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
               "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer",
               "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without user, default port and fragment; an empty path is ``/``."""
    url = F.regexp_replace(F.trim(url), r"#[\s\S]*$", "")
    site = F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?]*)", 1)
    rest = F.substr(url, F.length(site) + 1)
    plain = F.regexp_replace(F.lower(site), r"://[^@]*@", "://")
    plain = F.regexp_replace(F.regexp_replace(plain, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.when(site == "", url).otherwise(F.concat(plain, F.when(rest.startswith("/"), "").otherwise("/"), rest))


def field(headers: Column, name: str) -> Column:
    """The first value of a header field, whatever the case of its name; null if there is none."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def validators_agree(revisit: Column, response: Column) -> Column:
    """Whether headers can belong to the same content: by entity tag, else by change time, else yes."""
    tag, stored = (F.regexp_replace(field(h, "etag"), "^W/", "") for h in (revisit, response))
    changed, before = (field(h, "last-modified") for h in (revisit, response))
    return F.when(tag.isNotNull(), F.coalesce(tag == stored, F.lit(False))).when(
        changed.isNotNull(), F.coalesce(changed == before, F.lit(False))).otherwise(True)


def updated_headers(stored: Column, new: Column) -> Column:
    """The stored header fields, with those that ``new`` may update replaced."""
    new = F.filter(F.coalesce(new, F.array()), lambda h: ~F.lower(h["name"]).isin(*NOT_UPDATED))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), new)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The full content of each not-modified capture.

    ``records`` has ``record_id`` (unique), ``url``, ``captured`` (timestamp), ``kind`` (``response`` or
    ``revisit``), ``headers`` (list of ``name``, ``value``; null: none) and ``payload``; other columns are ignored.
    Returns for each revisit ``record_id``, ``url``, ``captured``, ``outcome``, ``response_id``, ``headers`` and
    ``payload``. The outcome is ``resolved``; ``changed`` if the latest earlier response of that URL has other
    validators; or ``missing`` if there is none, or the URL or time is null. The last three columns are null unless
    it is resolved. Of captures at one time, the smaller id is earlier.
    """
    order = F.struct("captured", "record_id")
    rows = records.select(
        "record_id", "url", "captured", "kind", canonical_url(F.col("url")).alias("page"),
        F.coalesce("headers", F.array().cast(records.schema["headers"].dataType)).alias("headers"),
        F.floor(F.unix_seconds("captured") / BLOCK_SECONDS).alias("block"))
    usable = rows.where("page is not null and captured is not null and kind in ('response', 'revisit')")
    response = F.when(F.col("kind") == "response", F.struct("record_id", "headers"))

    # The last response of each block, handed on to the blocks after it: one row for each URL and block.
    ends = usable.groupBy("page", "block").agg(F.max_by(response, F.when(F.col("kind") == "response", order)).alias("end"))
    earlier = Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("page", "block", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    inside = Window.partitionBy("page", "block").orderBy("captured", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = (usable.withColumn("near", F.last(response, ignorenulls=True).over(inside)).where("kind = 'revisit'")
              .join(carried, ["page", "block"]).select("record_id", F.coalesce("near", "carried").alias("found")))

    agree = validators_agree(F.col("headers"), F.col("found.headers"))
    outcome = F.when(F.col("found").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    judged = (rows.where("kind = 'revisit'").join(latest, "record_id", "left").withColumn("outcome", outcome)
              .select("record_id", "url", "captured", "outcome",
                      F.when(F.col("outcome") == "resolved", F.col("found.record_id")).alias("response_id"),
                      F.when(F.col("outcome") == "resolved", updated_headers(F.col("found.headers"), F.col("headers")))
                      .alias("headers")))
    payloads = records.where("kind = 'response'").select(F.col("record_id").alias("response_id"), "payload")
    return judged.join(payloads, "response_id", "left").select(
        "record_id", "url", "captured", "outcome", "response_id", "headers", "payload")
