"""Jobs over model-ready weekly (or daily) series: ``unit_series``.

Each series is fitted and evaluated in one task of a grouped Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.operators import forecast
from shelfstat.sources.tables import read_table

SERIES_TABLE = "unit_series"
HORIZON_DAYS = 365


def series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERIES_TABLE).select("ID", "ds", "y")


def run_fit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One parameter row per series: n, first and last date, status, params."""
    return forecast.fit_series(series_rows(spark, data_dir))


def run_forecast_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_dates(series_rows(spark, data_dir), HORIZON_DAYS)


def run_series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.series_index(series_rows(spark, data_dir))


def run_forecast_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components and forecast on observed and 365 future daily dates."""
    return forecast.forecast_all(series_rows(spark, data_dir), HORIZON_DAYS)


def run_forecast_without_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_all(series_rows(spark, data_dir), HORIZON_DAYS, weekly=False)


def run_series_fit_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed values beside their fitted components."""
    return forecast.actuals_with_fit(series_rows(spark, data_dir))


def run_weekly_forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's forecast on each series' own reporting weekdays."""
    out = forecast.fit_and_forecast(series_rows(spark, data_dir), HORIZON_DAYS, reporting_weekdays_only=True)
    return out.select("ID", "ds", "Index", *forecast.COMPONENTS)


def run_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast errors over every series' last quarter, beside those of repeating its last value."""
    return forecast.backtest(series_rows(spark, data_dir))


def run_underlying_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each series grows once its seasons are taken out, and when its season peaks."""
    return forecast.underlying_trend(series_rows(spark, data_dir))
