"""Column expressions: lenient parsing, exact totals, ratios and formatting."""

from shelfstat.functions.parsing import (
    clean_measure,
    clean_week,
    parse_date_text,
    parse_number_text,
    strip_space,
)
from shelfstat.functions.totals import ratio, total
from shelfstat.functions.formatting import format_total

__all__ = [
    "clean_measure",
    "clean_week",
    "parse_date_text",
    "parse_number_text",
    "strip_space",
    "ratio",
    "total",
    "format_total",
]
