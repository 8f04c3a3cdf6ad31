"""Zone-independent time arithmetic.

Every clock inside the jobs is either epoch microseconds (``LongType``) or a
``TIMESTAMP_NTZ`` holding the UTC wall time. Conversions go through microsecond
arithmetic on the NTZ epoch, never through the session time zone, so results do not
move when the session or host zone changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def ntz_epoch() -> Column:
    """The NTZ timestamp 1970-01-01 00:00:00."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def micros_to_ntz(micros: Column) -> Column:
    """Epoch microseconds to the UTC wall time as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", micros, ntz_epoch())


def ntz_to_micros(ts: Column) -> Column:
    """A TIMESTAMP_NTZ holding UTC wall time back to epoch microseconds."""
    return F.timestamp_diff("MICROSECOND", ntz_epoch(), ts)


def epoch_seconds_to_micros(seconds: Column) -> Column:
    """Epoch seconds (double) to microseconds, truncated; NaN and infinities give null."""
    return (seconds * F.lit(MICROS_PER_SECOND)).try_cast("bigint")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to the UTC wall time as TIMESTAMP_NTZ, truncated to the microsecond."""
    return micros_to_ntz(epoch_seconds_to_micros(seconds))


def instant_to_utc_ntz(ts: Column) -> Column:
    """A TIMESTAMP (an instant) to its UTC wall time as TIMESTAMP_NTZ."""
    return micros_to_ntz(F.unix_micros(ts))


def instant_micros(ts: Column) -> Column:
    """A TIMESTAMP (an instant) to epoch microseconds."""
    return F.unix_micros(ts)


def day_number(micros: Column) -> Column:
    """Days since 1970-01-01 of an epoch-microsecond instant (UTC calendar)."""
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def day_number_to_date(days: Column) -> Column:
    """Days since 1970-01-01 to a DATE."""
    return F.date_add(F.lit(dt.date(1970, 1, 1)), days.cast("int"))


def date_to_day_number(d: Column) -> Column:
    """A DATE to days since 1970-01-01."""
    return F.datediff(d, F.lit(dt.date(1970, 1, 1))).cast("bigint")


def parse_iso_timestamp(text: Column) -> Column:
    """ISO 8601 text (``2021-03-04T10:22:01.512345``, optional offset or ``Z``) to UTC wall
    time as TIMESTAMP_NTZ; text without an offset is read as UTC, bad text gives null."""
    with_offset = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    naive = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return instant_to_utc_ntz(F.coalesce(with_offset, naive))


def as_micros(value) -> int:
    """A Python clock value to epoch microseconds.

    Accepts a naive ``datetime`` (read as UTC), an aware ``datetime``, a ``date``
    (its midnight UTC), an ISO 8601 string, or an integer number of microseconds.
    """
    if isinstance(value, bool):
        raise TypeError("a clock cannot be a boolean")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text) if ("T" in text or " " in text) else dt.date.fromisoformat(text)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        delta = value - dt.datetime(1970, 1, 1)
        return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
    if isinstance(value, dt.date):
        return (value - dt.date(1970, 1, 1)).days * MICROS_PER_DAY
    raise TypeError(f"unsupported clock value: {value!r}")


def clock(value) -> Column:
    """A clock given as a Python value or a Column of epoch microseconds, as a Column."""
    if isinstance(value, Column):
        return value
    return F.lit(as_micros(value)).cast("bigint")
