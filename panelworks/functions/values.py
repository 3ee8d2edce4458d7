"""Parsing and formatting of delivered values.

Delivered values are text.  A value is a plain decimal number with an
optional sign, decimals and exponent, possibly wrapped in white space.
Everything else (``..``, ``NaN``, empty text, infinities, hexadecimal or
Java-style ``1.5d`` literals) is missing.  A bare ``try_cast`` would accept
``NaN``, ``Infinity``, ``0x1p3`` and ``1.5d``, so parsing first checks that
the text uses only the characters of a decimal number (a ``translate`` that
deletes them must leave nothing) and lets the cast reject malformed
arrangements such as ``1e`` or ``1.2.3``.  That gate is a per-character
mapping, several times cheaper than a regular expression on the largest
table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


# White space removed around delivered text: space, tab, line feed, carriage
# return, form feed and vertical tab.
BLANKS = " \t\n\r\f\u000b"

# The only characters a decimal number may use.
DECIMAL_CHARS = "0123456789+-.eE"


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(text, F.lit(BLANKS))


def is_decimal_text(text: Column) -> Column:
    """True when the text, without surrounding white space, is a decimal number."""
    return strip_blanks(text).rlike(DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Read delivered text as a double; NULL for missing or unparsable text.

    Overflowing exponents (``1e999``) read as infinity and are missing too.
    """
    trimmed = strip_blanks(text)
    only_number_chars = F.translate(trimmed, DECIMAL_CHARS, "") == F.lit("")
    number = F.when(only_number_chars, trimmed.try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def parse_decimals(texts: Column) -> Column:
    """``parse_decimal`` of every text of an array.

    Each step goes over the whole array, since Spark evaluates an expression
    that a lambda repeats once for every time it is written.
    """
    trimmed = F.transform(texts, strip_blanks)
    numbers = F.transform(trimmed, lambda t: F.when(F.translate(t, DECIMAL_CHARS, "") == F.lit(""), t.try_cast("double")))
    return F.transform(numbers, lambda n: F.when(F.abs(n) < F.lit(float("inf")), n))


def round_half_away(value: Column, places: int) -> Column:
    """Round half away from zero to a number of decimal places."""
    return F.round(value, places)


def format_fixed(value: Column, places: int) -> Column:
    """Text with exactly ``places`` decimals after rounding half away from zero; NULL stays NULL."""
    return F.when(value.isNotNull(), F.format_string(f"%.{places}f", F.round(value, places)))
