"""Data-quality profile of the cleaned, labelled table.

All counts cover every de-duplicated row, excluded periods too. The
operators read a *quality grain*: the labelled rows aggregated once to
(week, period, include, product line, year) with row, null and negative
counts and exact measure sums. That table is small (weeks x lines x years)
whatever the row count, so the nine report lines, the null profile and the
summaries all come from one partial aggregate of the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.config import ReportSettings
from shelfstat.functions.formatting import format_date, format_total
from shelfstat.functions.parsing import parse_date_text, parse_number_text
from shelfstat.functions.totals import exact_sum

GRAIN_ROWS = "_rows"
NULL_UNITS = "_null_units"
NULL_SALES = "_null_sales"
NEG_UNITS = "_neg_units"
NEG_SALES = "_neg_sales"


def _c(name: str) -> F.Column:
    return F.col(f"`{name}`")


def grain_keys(labelled: DataFrame, settings: ReportSettings = ReportSettings(), key: str | None = None) -> list[str]:
    cols = settings.columns
    keys = [cols.week, cols.period, cols.include, key or cols.franchise]
    if cols.year in labelled.columns:
        keys.append(cols.year)
    return keys


def quality_grain(
    labelled: DataFrame, settings: ReportSettings = ReportSettings(), key: str | None = None
) -> DataFrame:
    """Labelled rows summed to (week, period, include, key[, year]).

    Measure columns keep their names and hold exact decimal sums, so every
    summary operator reads this table like the rows themselves.
    """
    cols = settings.columns
    units, sales = _c(cols.units), _c(cols.sales)
    return labelled.groupBy(*[_c(k) for k in grain_keys(labelled, settings, key)]).agg(
        F.count(F.lit(1)).alias(GRAIN_ROWS),
        F.count_if(units.isNull()).alias(NULL_UNITS),
        F.count_if(sales.isNull()).alias(NULL_SALES),
        F.count_if(units < 0).alias(NEG_UNITS),
        F.count_if(sales < 0).alias(NEG_SALES),
        exact_sum(units).alias(cols.units),
        exact_sum(sales).alias(cols.sales),
    )


def null_profile_columns(
    grain: DataFrame, settings: ReportSettings = ReportSettings(), with_year: bool | None = None
) -> list[str]:
    cols = settings.columns
    names = [cols.week, cols.franchise, cols.sales, cols.units]
    if with_year if with_year is not None else cols.year in grain.columns:
        names.append(cols.year)
    names.append(cols.period)
    return names


def null_profile(
    grain: DataFrame, settings: ReportSettings = ReportSettings(), with_year: bool | None = None
) -> DataFrame:
    """(Column, Null_Count) for week, franchise, sales, units, [year,] period.

    ``year`` is profiled when the input carried it (default: when the grain
    has it); a year derived from the week is not part of the profile.
    """
    cols = settings.columns
    rows = F.col(GRAIN_ROWS)
    counts = []
    names = null_profile_columns(grain, settings, with_year)
    for name in names:
        if name == cols.units:
            c = F.sum(NULL_UNITS)
        elif name == cols.sales:
            c = F.sum(NULL_SALES)
        else:
            c = F.sum(F.when(_c(name).isNull(), rows).otherwise(0))
        counts.append(F.coalesce(c, F.lit(0)).cast(T.LongType()))
    one = grain.agg(*[c.alias(f"_n{i}") for i, c in enumerate(counts)])
    entries = ", ".join(f"{i}, {_sql_text(n)}, `_n{i}`" for i, n in enumerate(names))
    return (
        one.select(F.expr(f"stack({len(names)}, {entries}) AS (_pos, Column, Null_Count)"))
        .orderBy("_pos")
        .drop("_pos")
    )


def negative_counts(grain: DataFrame) -> DataFrame:
    """Rows with units below 0 and rows with sales below 0."""
    return grain.agg(
        F.coalesce(F.sum(NEG_UNITS), F.lit(0)).cast(T.LongType()).alias("negative_units"),
        F.coalesce(F.sum(NEG_SALES), F.lit(0)).cast(T.LongType()).alias("negative_sales"),
    )


def week_coverage(grain: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    """Distinct weeks overall and included; latest and earliest week."""
    cols = settings.columns
    week = _c(cols.week)
    return grain.agg(
        F.count_distinct(week).alias("weeks_all"),
        F.count_distinct(F.when(_c(cols.include) == "Include", week)).alias("weeks_included"),
        F.max(week).alias("latest_week"),
        F.min(week).alias("earliest_week"),
    )


def run_metrics(grain: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    """Rows exported (included rows) and distinct included weeks."""
    cols = settings.columns
    inc = _c(cols.include) == "Include"
    return grain.agg(
        F.coalesce(F.sum(F.when(inc, F.col(GRAIN_ROWS))), F.lit(0)).cast(T.LongType()).alias("rows_exported"),
        F.count_distinct(F.when(inc, _c(cols.week))).alias("weeks_included"),
    )


QUALITY_LABELS = (
    "Duplicate rows removed",
    "Negative {units} rows",
    "Negative {sales} rows",
    "Distinct weeks (full data)",
    "Distinct weeks (included only)",
    "Latest week (full data)",
    "Earliest week (full data)",
    "Overall Units (included)",
    "Overall Sales (included)",
)


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quality_summary(
    grain: DataFrame, parsed_rows: DataFrame | F.Column, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Nine (Metric, Value) lines in report order.

    ``parsed_rows`` is the typed table before de-duplication (or a column
    holding its row count); that count minus the grain's row total is the
    number of copies removed.
    """
    cols = settings.columns
    inc = _c(cols.include) == "Include"
    week = _c(cols.week)
    if isinstance(parsed_rows, DataFrame):
        raw_count = parsed_rows.select(F.count(F.lit(1))).scalar()
    else:
        raw_count = parsed_rows
    one = grain.agg(
        (raw_count - F.coalesce(F.sum(GRAIN_ROWS), F.lit(0))).alias("v0"),
        F.coalesce(F.sum(NEG_UNITS), F.lit(0)).alias("v1"),
        F.coalesce(F.sum(NEG_SALES), F.lit(0)).alias("v2"),
        F.count_distinct(week).alias("v3"),
        F.count_distinct(F.when(inc, week)).alias("v4"),
        F.max(week).alias("v5"),
        F.min(week).alias("v6"),
        exact_sum(F.when(inc, _c(cols.units))).alias("v7"),
        exact_sum(F.when(inc, _c(cols.sales))).alias("v8"),
    )
    values = [
        F.col("v0").cast(T.LongType()).cast(T.StringType()),
        F.col("v1").cast(T.LongType()).cast(T.StringType()),
        F.col("v2").cast(T.LongType()).cast(T.StringType()),
        F.col("v3").cast(T.StringType()),
        F.col("v4").cast(T.StringType()),
        format_date(F.col("v5")),
        format_date(F.col("v6")),
        format_total(F.col("v7"), 0),
        format_total(F.col("v8"), 2, "$"),
    ]
    labels = [lbl.format(units=cols.units, sales=cols.sales) for lbl in QUALITY_LABELS]
    texts = one.select(*[v.alias(f"t{i}") for i, v in enumerate(values)])
    entries = ", ".join(f"{i}, {_sql_text(lbl)}, t{i}" for i, lbl in enumerate(labels))
    return (
        texts.select(F.expr(f"stack({len(labels)}, {entries}) AS (_pos, Metric, Value)"))
        .orderBy("_pos")
        .drop("_pos")
    )


def expect_row_count(df: DataFrame, expected: int) -> DataFrame:
    """(actual, expected, ok): a row-count check that reports, never raises."""
    return df.agg(F.count(F.lit(1)).alias("actual")).select(
        "actual",
        F.lit(expected).cast(T.LongType()).alias("expected"),
        (F.col("actual") == F.lit(expected)).alias("ok"),
    )


def parsed_week_ends(raw: DataFrame, source: str = "week_end") -> DataFrame:
    """Each distinct raw week-end text with the date it denotes, or null."""
    texts = raw.select(_c(source)).where(_c(source).isNotNull()).distinct()
    return texts.select(_c(source), parse_date_text(_c(source)).alias("week"))


def parsed_measures(raw: DataFrame, measures: tuple[str, ...] = ("st_units", "st_retail_usd")) -> DataFrame:
    """Each distinct raw measure text (any measure column) with its number."""
    texts = None
    for m in measures:
        part = raw.select(_c(m).alias("raw")).where(F.col("raw").isNotNull())
        texts = part if texts is None else texts.unionByName(part)
    texts = texts.distinct()
    return texts.select("raw", parse_number_text(F.col("raw")).alias("value"))


def unparsed_values(
    raw: DataFrame, source: str = "week_end", measures: tuple[str, ...] = ("st_units", "st_retail_usd")
) -> DataFrame:
    """(Column, Value, Rows): raw texts that cleaning turns into null.

    Counted over every raw row, copies included; valid texts and nulls never
    appear. Bad values are only reported; the cleaned rows keep them as null.
    """
    checks = [F.struct(F.lit(source).alias("Column"), _c(source).alias("Value"), parse_date_text(_c(source)).isNull().alias("bad"))]
    for m in measures:
        checks.append(F.struct(F.lit(m).alias("Column"), _c(m).alias("Value"), parse_number_text(_c(m)).isNull().alias("bad")))
    cells = raw.select(F.explode(F.array(*checks)).alias("cell")).select("cell.*")
    bad = cells.where(F.col("Value").isNotNull() & F.col("bad"))
    return bad.groupBy("Column", "Value").agg(F.count(F.lit(1)).alias("Rows"))
