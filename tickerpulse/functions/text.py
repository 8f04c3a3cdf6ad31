"""Text expressions: token patterns, ticker stripping, newline collapsing.

Patterns use Unicode classes (``\\p{L}``, ``\\p{N}``) because Spark's ``\\w`` is
ASCII-only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ticker-like token: letters or digits, optionally joined by single dots (TRX.B).
MENTION_TOKEN = r"[\p{L}\p{N}]+(?:\.[\p{L}\p{N}]+)*"
# A word token for text normalisation: a maximal run of letters and digits.
WORD_TOKEN = r"[\p{L}\p{N}]+"
# A token made of letters only.
ALPHA_ONLY = r"^\p{L}+$"
# White space as Unicode defines it (includes no-break spaces).
WHITESPACE = r"(?U)\s+"
# Leading or trailing ASCII punctuation.
OUTER_PUNCT = r"^\p{Punct}+|\p{Punct}+$"


def extract_all(text: Column, pattern: str) -> Column:
    """All maximal matches of ``pattern`` in ``text``, in order; null text gives null."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def mention_tokens(text: Column, case_sensitive: bool = False) -> Column:
    """Ticker-like tokens of ``text``; upper-cased first unless ``case_sensitive``."""
    return extract_all(text if case_sensitive else F.upper(text), MENTION_TOKEN)


def strip_ticker(title: Column, stock: Column) -> Column:
    """Delete every exact-case, literal occurrence of ``stock`` from ``title``."""
    return F.replace(title, stock, F.lit(""))


def strip_ticker_whole_word(title: Column, stock: Column) -> Column:
    """Delete ``stock`` from ``title`` only where no letter or digit touches it."""
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), stock, F.lit(r"\E(?![\p{L}\p{N}])"))
    return F.regexp_replace(title, pattern, F.lit(""))


def collapse_newlines(text: Column) -> Column:
    """Replace each maximal run of line feeds by one space; carriage returns stay."""
    return F.regexp_replace(text, F.lit("\n+"), F.lit(" "))


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of the single character ``ch`` in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def is_all_caps(token: Column) -> Column:
    """True when the token has a cased character and none in lower case."""
    return (F.upper(token) == token) & (F.lower(token) != token)
