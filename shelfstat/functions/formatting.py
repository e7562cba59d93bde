"""Text formatting for the data-quality report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def format_total(c: Column, decimals: int, prefix: str = "") -> Column:
    """Comma-grouped number text: 1235 -> '1,235'; with '$', '$-1,234.50'.

    Rounding is half-even on the double, as Python's format() does.
    """
    return F.concat(F.lit(prefix), F.format_number(c.cast(T.DoubleType()), decimals))


def format_date(c: Column) -> Column:
    """A date as yyyy-mm-dd text, null stays null."""
    return F.date_format(c, "yyyy-MM-dd")
