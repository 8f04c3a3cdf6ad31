"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals; negative zero becomes zero."""
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def hot_score(score: Column, created_seconds: Column) -> Column:
    """The forum "hot" rank: sign(s) * log10(max(|s|, 1)) + created / 45000."""
    s = score.cast("double")
    return F.signum(s) * F.log10(F.greatest(F.abs(s), F.lit(1.0))) + created_seconds / F.lit(45000.0)
