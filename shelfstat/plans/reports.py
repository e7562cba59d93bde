"""Whole report jobs: raw rows in, named report tables out.

Every table is a deterministic function of the input. By default a table
is never written over: a job refuses an output folder that already holds its
tables. The ``run_*`` jobs write each run to a new folder and publish it when
it is complete, so their tables replace the earlier ones as one set (see
``shelfstat.sources.published``). Inputs and switches are validated before any
Spark job.

Work sharing: the labelled rows are staged once as Parquet (in the session's
shared checkpoint folder), the detail table is written from them, and every
summary reads the small quality grain aggregated from them. The fact rows
are de-duplicated once per run, not once per table.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.config import ReportSettings
from shelfstat.operators import aggregates as agg
from shelfstat.operators import forecast, growth, periods, quality
from shelfstat.operators.clean import drop_exact_duplicates, observed_weeks, parse_sales_rows, require_columns
from shelfstat.session import job_dir, stage
from shelfstat.sources.published import publish
from shelfstat.sources.tables import read_table

log = logging.getLogger(__name__)
DEFAULT = ReportSettings()


def write_table(
    df: DataFrame, path: str, order: list | None = None, fmt: str = "parquet", mode: str = "errorifexists"
) -> None:
    """Write the table at ``path`` whole, rows in ``order`` when given.

    Report orders end in tie-breaking columns, so the range partitioning of
    a large sorted write can split a single week over many tasks. With the
    default mode an existing table at ``path`` is an error, never replaced.
    """
    out = df.orderBy(*order) if order else df
    out.write.mode(mode).format(fmt).save(path)


def _c(name: str) -> F.Column:
    return F.col(f"`{name}`")


@dataclass(frozen=True)
class ReportTables:
    """Names of the written tables."""

    detail: str = "TTM_LY_Only"
    business_detail: str = "Raw_Data"
    crosstab_sales: str = "CrossTab_Sales"
    crosstab_units: str = "CrossTab_Units"
    analytical: str = "Analytical_Table"
    franchise: str = "Franchise_Summary"
    year: str = "Year_Summary"
    period: str = "WeekMapping_Summary"
    weekly: str = "Weekly_Summary"
    avg_price: str = "Avg_Price"
    quality: str = "Data_Quality"
    nulls: str = "Data_Quality_Nulls"
    forecast_input: str = "Forecast_Input"
    forecast_output: str = "Forecast_Output"
    forecast_check: str = "Forecast_Row_Check"


TABLES = ReportTables()


def _detail_order(settings: ReportSettings) -> list:
    cols = settings.columns
    return [
        _c(cols.week).desc_nulls_last(),
        _c(cols.franchise).asc_nulls_last(),
        F.col("Sales").asc_nulls_last(),
        F.col("Units").asc_nulls_last(),
        _c(cols.year).asc_nulls_last(),
    ]


def _write_summaries(grain: DataFrame, out_dir: str, settings: ReportSettings, qa: bool, mode: str, fmt: str = "parquet") -> None:
    """Crosstabs, analytical table, summaries and average price from the grain."""
    cols = settings.columns
    inc = periods.included_rows(grain, settings)
    key = cols.franchise
    analytical = growth.analytical_table(inc, settings)
    write_table(analytical, os.path.join(out_dir, TABLES.analytical), [F.col("TTM_Sales").desc(), _c(key)], mode=mode, fmt=fmt)
    write_table(
        agg.franchise_summary(inc, cols), os.path.join(out_dir, TABLES.franchise), [F.col("Sales").desc(), _c(key)],
        mode=mode, fmt=fmt,
    )
    write_table(
        agg.average_price(inc, settings), os.path.join(out_dir, TABLES.avg_price), [_c(cols.week), _c(key)],
        mode=mode, fmt=fmt,
    )
    if not qa:
        return
    totals = agg.period_franchise_totals(inc, settings)
    write_table(agg.crosstab_sales(totals, settings), os.path.join(out_dir, TABLES.crosstab_sales), [_c(key)], mode=mode, fmt=fmt)
    write_table(agg.crosstab_units(totals, settings), os.path.join(out_dir, TABLES.crosstab_units), [_c(key)], mode=mode, fmt=fmt)
    write_table(agg.year_summary(inc, cols), os.path.join(out_dir, TABLES.year), [_c(cols.year)], mode=mode, fmt=fmt)
    write_table(agg.period_summary(inc, cols), os.path.join(out_dir, TABLES.period), [_c(cols.period).desc()], mode=mode, fmt=fmt)
    write_table(agg.weekly_summary(inc, cols), os.path.join(out_dir, TABLES.weekly), [_c(cols.week).desc()], mode=mode, fmt=fmt)


def sales_qa_report(
    raw: DataFrame, out_dir: str, settings: ReportSettings = DEFAULT, mode: str = "errorifexists"
) -> DataFrame:
    """The full QA report: eleven tables; returns the data-quality lines.

    Tables: the included detail rows, both crosstabs, the analytical table,
    the franchise, year, period and weekly summaries, average price, the
    nine quality lines and the null profile.
    """
    cols = settings.columns
    require_columns(raw, cols.required())
    has_year = cols.year in raw.columns
    parsed = parse_sales_rows(raw, cols)
    weeks = observed_weeks(raw, cols)
    labelled = stage(periods.label_periods(drop_exact_duplicates(parsed), settings, weeks_from=weeks), "labelled")
    detail = periods.sales_detail(periods.included_rows(labelled, settings), settings)
    write_table(detail, os.path.join(out_dir, TABLES.detail), _detail_order(settings), mode=mode)
    grain = stage(quality.quality_grain(periods.ensure_year(labelled, settings), settings), "grain")
    _write_summaries(grain, out_dir, settings, qa=True, mode=mode)
    lines = quality.quality_summary(grain, parsed, settings)
    write_table(lines, os.path.join(out_dir, TABLES.quality), mode=mode)
    write_table(quality.null_profile(grain, settings, with_year=has_year), os.path.join(out_dir, TABLES.nulls), mode=mode)
    return lines


def analytical_report(
    raw: DataFrame, out_dir: str, settings: ReportSettings = DEFAULT, mode: str = "errorifexists", fmt: str = "parquet"
) -> DataFrame:
    """The business report: detail, analytical table, franchise summary and
    average price; returns the analytical table.

    Only the reported weeks are needed, so rows of other weeks are dropped
    before de-duplication.
    """
    cols = settings.columns
    require_columns(raw, cols.required())
    weeks = observed_weeks(raw, cols)
    included = stage(periods.label_included(parse_sales_rows(raw, cols), settings, weeks_from=weeks), "included")
    detail = periods.sales_detail(included, settings)
    write_table(detail, os.path.join(out_dir, TABLES.business_detail), _detail_order(settings), mode=mode, fmt=fmt)
    grain = stage(quality.quality_grain(periods.ensure_year(included, settings), settings), "grain")
    _write_summaries(grain, out_dir, settings, qa=False, mode=mode, fmt=fmt)
    return growth.analytical_table(grain, settings)


def franchise_forecast_input(raw: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Weekly included units per product line: (week, franchise, Sum_Units)."""
    cols = settings.columns
    require_columns(raw, cols.required())
    weeks = observed_weeks(raw, cols)
    included = periods.label_included(parse_sales_rows(raw, cols), settings, weeks_from=weeks)
    return agg.forecast_input(agg.average_price(included, settings), settings)


def forecast_input_export(
    raw: DataFrame, out_dir: str, settings: ReportSettings = DEFAULT, mode: str = "errorifexists"
) -> DataFrame | None:
    """Write the model input table when the export switch is on and return it.

    With the switch off nothing is written and None is returned.
    """
    if not settings.export_forecast_input:
        return None
    cols = settings.columns
    table = franchise_forecast_input(raw, settings)
    path = os.path.join(out_dir, TABLES.forecast_input)
    write_table(table, path, [_c(cols.week), _c(cols.franchise)], mode=mode)
    return table.sparkSession.read.parquet(path)


def forecast_report(
    raw: DataFrame, out_dir: str, settings: ReportSettings = DEFAULT, mode: str = "errorifexists"
) -> DataFrame:
    """Fit every product line's weekly units; write actuals with components.

    Fails before any work when modelling is on and the input export is off.
    Also writes the row-count check, which warns but never fails.
    """
    settings.validate_switches()
    cols = settings.columns
    inputs = forecast_input_export(raw, out_dir, settings, mode)
    if not settings.run_forecast:
        return None
    series = forecast.as_series(inputs, cols.franchise, cols.week, "Sum_Units")
    fitted = forecast.actuals_with_fit(series)
    path = os.path.join(out_dir, TABLES.forecast_output)
    write_table(fitted, path, [F.col("ID"), F.col("ds")], mode=mode)
    output = inputs.sparkSession.read.parquet(path)
    check = quality.expect_row_count(output, settings.expected_forecast_rows)
    check_path = os.path.join(out_dir, TABLES.forecast_check)
    write_table(check, check_path, mode=mode)
    row = inputs.sparkSession.read.parquet(check_path).first()
    if row is not None and not row["ok"]:
        log.warning("forecast output has %s rows, expected %s", row["actual"], row["expected"])
    return output


def forecast_row_check(
    raw: DataFrame, out_dir: str, settings: ReportSettings = DEFAULT, mode: str = "errorifexists"
) -> DataFrame:
    """(actual, expected, ok) for the model output's row count."""
    forecast_report(raw, out_dir, settings, mode)
    return raw.sparkSession.read.parquet(os.path.join(out_dir, TABLES.forecast_check))


# Jobs over a folder of tables ----------------------------------------------

RAW_TABLE = "sell_through_raw"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def run_sales_qa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(spark, job_dir(spark, "sales_qa_report", data_dir), lambda folder: sales_qa_report(_raw(spark, data_dir), folder))


def run_analytical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(spark, job_dir(spark, "analytical_report", data_dir), lambda folder: analytical_report(_raw(spark, data_dir), folder))


def run_forecast_input_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(spark, job_dir(spark, "forecast_input_export", data_dir), lambda folder: forecast_input_export(_raw(spark, data_dir), folder))


def run_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(spark, job_dir(spark, "forecast_report", data_dir), lambda folder: forecast_report(_raw(spark, data_dir), folder))


def run_forecast_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(spark, job_dir(spark, "forecast_report", data_dir), lambda folder: forecast_row_check(_raw(spark, data_dir), folder))


def run_series_as_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly product-line units as model series (ID, ds, y)."""
    return forecast.as_series(franchise_forecast_input(_raw(spark, data_dir)), "franchise", "week", "Sum_Units")


def run_franchise_forecast_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows, future dates included, for every product line."""
    series = forecast.as_series(franchise_forecast_input(_raw(spark, data_dir)), "franchise", "week", "Sum_Units")
    return forecast.forecast_all(series, DEFAULT.horizon_days)
