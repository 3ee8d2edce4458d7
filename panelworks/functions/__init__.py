"""Column expressions shared by the operators (all JVM-side Spark SQL)."""

from panelworks.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    format_fixed,
    is_decimal_text,
    parse_decimal,
    parse_decimals,
    round_half_away,
    strip_blanks,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "format_fixed",
    "is_decimal_text",
    "parse_decimal",
    "parse_decimals",
    "round_half_away",
    "strip_blanks",
]
