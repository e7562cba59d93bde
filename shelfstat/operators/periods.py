"""Reporting periods by rank among the distinct observed weeks.

The newest ``period_weeks`` distinct week values are TTM, the next as many
LY, everything older PY, across all product lines. Dates are not snapped to
a calendar week, so gaps stretch a period. A null week has no period.

The lookup holds at most ``2 * period_weeks`` rows: it is a top-k over the
distinct weeks (each task keeps its own top-k, so no task sees all weeks)
and is broadcast to the fact rows. Its size is fixed by the setting, not by
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.config import ReportSettings
from shelfstat.operators.clean import drop_exact_duplicates


def distinct_weeks(df: DataFrame, week: str = "week") -> DataFrame:
    """Distinct non-null week values."""
    return df.select(week).where(F.col(week).isNotNull()).distinct()


def period_lookup(df: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    """(week, label) for the newest 2 * period_weeks distinct weeks."""
    week = settings.columns.week
    p = settings.period_weeks
    current, prior = settings.periods
    # Nulls sort last, so the newest 2p + 1 values hold every week needed.
    # The null filter stays above the limit: below it, the optimizer would
    # push it under the distinct and type every row instead of every value.
    newest = (
        df.select(week).distinct().orderBy(F.col(week).desc_nulls_last()).limit(2 * p + 1)
        .where(F.col(week).isNotNull())
    )
    rank = F.row_number().over(Window.orderBy(F.col(week).desc()))
    ranked = newest.select(week, rank.alias("_rank")).where(F.col("_rank") <= 2 * p)
    return ranked.select(
        week, F.when(F.col("_rank") <= p, F.lit(current)).otherwise(F.lit(prior)).alias(settings.columns.period)
    )


def week_periods(df: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    """Every distinct week with its rank (1 = newest) and period label.

    Ranks all distinct weeks in one window; the input is the distinct week
    values, whose count is bounded by the calendar days the data spans.
    """
    week = settings.columns.week
    p = settings.period_weeks
    current, prior = settings.periods
    rank = F.row_number().over(Window.orderBy(F.col(week).desc()))
    ranked = distinct_weeks(df, week).select(week, rank.alias("rank"))
    return ranked.select(
        week,
        F.col("rank").cast(T.IntegerType()).alias("rank"),
        F.when(F.col("rank") <= p, F.lit(current))
        .when(F.col("rank") <= 2 * p, F.lit(prior))
        .otherwise(F.lit(settings.older_period))
        .alias(settings.columns.period),
    )


def include_flag(period: F.Column, settings: ReportSettings = ReportSettings()) -> F.Column:
    """'Include' for the reported periods, else 'Exclude' (null periods too)."""
    return F.when(period.isin(*settings.periods), F.lit("Include")).otherwise(F.lit("Exclude"))


def label_periods(
    clean: DataFrame,
    settings: ReportSettings = ReportSettings(),
    weeks_from: DataFrame | None = None,
) -> DataFrame:
    """Add the period label and the Include flag to every row.

    ``weeks_from`` supplies the weeks that are ranked (default: ``clean``);
    periods of a combined feed rank the weeks of all feeds together.
    """
    cols = settings.columns
    lookup = period_lookup(weeks_from if weeks_from is not None else clean, settings).withColumnRenamed(
        cols.period, "_period"
    )
    joined = clean.join(F.broadcast(lookup), on=cols.week, how="left")
    period = (
        F.when(F.col(cols.week).isNull(), F.lit(None).cast(T.StringType()))
        .otherwise(F.coalesce(F.col("_period"), F.lit(settings.older_period)))
    )
    out = joined.select(*[F.col(f"`{c}`") for c in clean.columns], period.alias(cols.period))
    return out.withColumn(cols.include, include_flag(F.col(f"`{cols.period}`"), settings))


def included_rows(labelled: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    """Rows of the reported periods."""
    return labelled.where(F.col(settings.columns.include) == "Include")


def label_included(
    parsed: DataFrame,
    settings: ReportSettings = ReportSettings(),
    weeks_from: DataFrame | None = None,
) -> DataFrame:
    """Included rows with their label, filtered before de-duplication.

    The week is part of every row's identity, so dropping other weeks first
    removes no copy that matters and shrinks the de-duplication shuffle to
    the reported weeks.
    """
    cols = settings.columns
    lookup = period_lookup(weeks_from if weeks_from is not None else parsed, settings).withColumnRenamed(
        cols.week, "_week"
    )
    # The lookup holds no null week, so a null-safe key matches the same
    # rows as a plain one; it keeps the optimizer from inferring a not-null
    # filter on the typed week and evaluating the date typing a second time.
    inner = parsed.join(F.broadcast(lookup), F.col(f"`{cols.week}`").eqNullSafe(F.col("_week")), "inner")
    ordered = inner.select(*[parsed[f"`{c}`"] for c in parsed.columns], F.col(f"`{cols.period}`"))
    return drop_exact_duplicates(ordered).withColumn(cols.include, F.lit("Include"))


def ensure_year(df: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    """Add the calendar year of the week when the feed carries no year."""
    cols = settings.columns
    if cols.year in df.columns:
        return df
    return df.withColumn(cols.year, F.year(cols.week).cast(T.IntegerType()))


def sales_detail(included: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    """Report columns of the included rows: measures renamed Sales and Units."""
    cols = settings.columns
    df = ensure_year(included, settings)
    return df.select(
        F.col(f"`{cols.week}`"),
        F.col(f"`{cols.period}`"),
        F.col(f"`{cols.franchise}`"),
        F.col(f"`{cols.sales}`").alias("Sales"),
        F.col(f"`{cols.units}`").alias("Units"),
        F.col(f"`{cols.year}`"),
        F.col(f"`{cols.include}`"),
    )
