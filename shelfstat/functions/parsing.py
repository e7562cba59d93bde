"""Lenient parsing of typed-in dates and numbers.

A value that cannot be read becomes null and its row stays. Every rule is a
pure per-value expression that runs inside whole-stage codegen; no value's
parse depends on other rows (so the result never depends on row order).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# yyyy-m-d, optionally followed by one space and a time of day (dropped).
ISO_DATE_PATTERN = (
    r"^(\d{4}-\d{1,2}-\d{1,2})"
    r"( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?$"
)
# M/d/yyyy, as US spreadsheets print dates.
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
# Optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"
# Magnitudes from here on are treated as corrupt cells.
MAX_MAGNITUDE = 1e22


# White space trimmed from both ends: space, tab, line feed, vertical tab,
# form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_space(c: Column) -> Column:
    """Trim white space (spaces, tabs, line breaks) at both ends."""
    return F.trim(c, F.lit(WHITE_SPACE))


def parse_date_text(c: Column) -> Column:
    """Text to the calendar date it denotes, else null.

    Impossible dates (2023-02-30), bare serial numbers (45298) and words are
    null. The time of day is dropped, never rounded, and the date is not
    moved to a week end.
    """
    s = strip_space(c)
    # The patterns fix the shape; the date cast then rejects impossible days.
    iso = F.regexp_extract(s, ISO_DATE_PATTERN, 1)
    us = F.regexp_extract(s, US_DATE_PATTERN, 0)
    us_as_iso = F.concat_ws("-", F.substring_index(us, "/", -1), F.substring_index(us, "/", 1), F.substring_index(F.substring_index(us, "/", 2), "/", -1))
    return (
        F.when(iso != "", iso.try_cast(T.DateType()))
        .when(us != "", us_as_iso.try_cast(T.DateType()))
        .otherwise(F.lit(None).cast(T.DateType()))
    )


def parse_number_text(c: Column) -> Column:
    """Text to a double when it is a plain number below 1e22 in magnitude.

    '12.0', ' 17.99 ' and '1.2e3' parse; '$5', '1,200', '-', 'NaN', 'inf',
    '12 units' and empty text are null.
    """
    s = strip_space(c)
    v = s.try_cast(T.DoubleType())
    return F.when(s.rlike(PLAIN_NUMBER_PATTERN) & (F.abs(v) < MAX_MAGNITUDE), v).otherwise(
        F.lit(None).cast(T.DoubleType())
    )


def finite_number(c: Column) -> Column:
    """A typed number, with NaN, infinities and magnitudes from 1e22 as null."""
    v = c.cast(T.DoubleType())
    return F.when(~F.isnan(v) & (F.abs(v) < MAX_MAGNITUDE), v).otherwise(
        F.lit(None).cast(T.DoubleType())
    )


def clean_week(c: Column, dtype: T.DataType) -> Column:
    """Week-end column of any input type to a date without time."""
    if isinstance(dtype, T.StringType):
        return parse_date_text(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.to_date(c)
    raise TypeError(f"cannot read a week end from a {dtype.simpleString()} column")


def clean_measure(c: Column, dtype: T.DataType) -> Column:
    """Units or dollars column of any input type to a finite double or null."""
    if isinstance(dtype, T.StringType):
        return parse_number_text(c)
    if isinstance(dtype, T.NumericType):
        return finite_number(c)
    raise TypeError(f"cannot read a measure from a {dtype.simpleString()} column")
