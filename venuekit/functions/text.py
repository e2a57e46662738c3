"""Text column expressions shared by the jobs; all run inside the JVM (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex building blocks (Java syntax) matching Python's Unicode-aware str semantics:
# white space as str.isspace() sees it, word characters as str.isalnum() plus '_', decimal digits.
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
WORD = r"[\p{L}\p{N}_]"
DIGIT = r"\p{Nd}"

# A text value that reads as a number: optional '-', digits, optional fraction.
NUMBER_TEXT = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
WHOLE_NUMBER_TEXT = r"\A-?[0-9]+\z"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(c, rf"\A{WS}+|{WS}+\z", "")


def clean_text(c: Column) -> Column:
    """Collapse every run of Unicode white space to one space and trim; NULL gives ''."""
    return F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), f"{WS}+", " "))


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def is_blank(c: Column) -> Column:
    """True for '' or text made only of Unicode white space."""
    return c.rlike(rf"\A{WS}*\z")


def number_or_null(c: Column) -> Column:
    """The value as a double if, trimmed, it is an optional '-', digits and an optional fraction."""
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def whole_number_or_null(c: Column) -> Column:
    """The value as a bigint if, trimmed, it is an optional '-' and digits."""
    t = strip_ws(c)
    return F.when(t.rlike(WHOLE_NUMBER_TEXT), t.try_cast("bigint"))


def count_or_null(c: Column) -> Column:
    """The value as a bigint if, trimmed, it consists of digits."""
    t = strip_ws(c)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("bigint"))


def percent_encode(c: Column) -> Column:
    """Percent-encode UTF-8 text, keeping letters, digits, '_.-~' and '/' and writing a space as %20.

    ``url_encode`` is form encoding (space as '+', '~' and '/' escaped, '*' kept), so its
    output is mapped to path encoding; a literal '+' in the input is already '%2B'.
    """
    enc = F.url_encode(c)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("%2F"), F.lit("/"))


# The same white-space class in RE2 syntax, for result SQL run by DuckDB.
WS_RE2 = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"

# SQL stating the result (checked with DuckDB in the tests): clean_text of every listing name.
CLEAN_TEXT_SQL = f"""
SELECT row_no, trim(regexp_replace(coalesce(restaurant_name, ''), '{WS_RE2}+', ' ', 'g')) AS clean_name
FROM listing_rows
"""
