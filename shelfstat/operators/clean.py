"""Cleaning: typing the raw columns and removing exact copies.

Copies are found over all columns after typing, so '10' and '10.0', or a
date with and without a time, become the same row. Rows that differ in any
other column (SKU, description, stores ...) all stay. De-duplication is the
one full-width shuffle of every job; it hashes whole rows, so a product line
holding a large share of the rows does not make a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.config import SalesColumns
from shelfstat.functions.parsing import clean_measure, clean_week


def require_columns(df: DataFrame, names: tuple[str, ...] | list[str]) -> None:
    """Fail before any job runs when a required column is missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(
            f"input lacks required column(s) {', '.join(repr(m) for m in missing)}; "
            f"it has {', '.join(df.columns)}"
        )


def standardize_week(df: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    """Drop the redundant week label and type the week end as ``week``."""
    if cols.label_week in df.columns and cols.label_week != cols.source_week:
        df = df.drop(cols.label_week)
    return df.select(
        *[
            clean_week(F.col(f"`{f.name}`"), f.dataType).alias(cols.week)
            if f.name == cols.source_week
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def parse_sales_rows(df: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    """Type a raw or typed feed: week end to a date, measures to finite doubles.

    Bad values become null; no row is dropped. Other columns pass through
    unchanged, in their input order, with ``week`` where the week end was.
    """
    require_columns(df, cols.required())
    df = standardize_week(df, cols)
    return df.select(
        *[
            clean_measure(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
            if f.name in (cols.units, cols.sales)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def observed_weeks(df: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    """Typed weeks of a raw feed's distinct week-end values (``week``).

    The same set of weeks as the typed rows have (with null for bad values,
    and repeats where two texts denote one date), found by typing only the
    distinct raw values after a partial aggregate on the raw column.
    """
    field = df.schema[cols.source_week]
    values = df.select(F.col(f"`{cols.source_week}`")).distinct()
    return values.select(clean_week(F.col(f"`{cols.source_week}`"), field.dataType).alias(cols.week))


def by_whole_row(df: DataFrame) -> DataFrame:
    """The same rows, with equal ones brought together in one partition.

    Few rows are copies, so looking for them before the shuffle would only
    hold most rows of an input file in memory.
    """
    return df.repartition(*[F.col(f"`{c}`") for c in df.columns])


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each full row; nulls compare equal."""
    return by_whole_row(df).dropDuplicates()


def clean_sell_through(df: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    """Typed, de-duplicated sell-through rows."""
    return drop_exact_duplicates(parse_sales_rows(df, cols))


def duplicate_count(parsed: DataFrame) -> DataFrame:
    """Surplus copies among typed rows: three equal rows count 2.

    One aggregation over the whole row, after the shuffle that brings copies
    together.
    """
    cols = [F.col(f"`{c}`") for c in parsed.columns]
    per_row = by_whole_row(parsed).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast(T.LongType()).alias("duplicates")
    )
