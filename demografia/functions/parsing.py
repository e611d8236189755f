"""Strict parsing of the export's text columns.

Dates must be ``yyyy-MM-dd`` calendar dates with nothing around them;
numbers must be plain finite decimals. Anything else (``NaN``, comma
decimals, blanks, pasted notes) does not parse. The shape is checked with a
regular expression before the built-in parser runs, so a value either
passes both or is rejected, and no text reaches a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits, dash, two digits, dash, two digits, whole value.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent; the whole value.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Null-free text made only of white space.
BLANK_PATTERN = r"^\s*\z"

_INFINITY = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def trimmed(c: Column | str) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def is_iso_date_text(c: Column | str) -> Column:
    """True when the text is a real ``yyyy-MM-dd`` calendar date."""
    return parse_iso_date(c).isNotNull()


def parse_iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; anything else (including
    impossible dates such as 2015-02-30) becomes null."""
    c = _col(c)
    # A cast takes a fraction of the time of a parser with a format.
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def is_number_text(c: Column | str) -> Column:
    """True when the text is a finite plain decimal number."""
    return parse_number(c).isNotNull()


def parse_number(c: Column | str) -> Column:
    """Parse decimal text to a double; junk, ``NaN``, comma decimals and
    values overflowing to infinity become null."""
    c = _col(c)
    value = c.try_cast("double")
    # The pattern is tested once; only the cheap cast repeats.
    return F.when(c.rlike(NUMBER_PATTERN), F.when(F.abs(value) < F.lit(_INFINITY), value))
