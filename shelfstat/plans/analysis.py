"""Jobs that explain the year-over-year figures and check the feed behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.config import ReportSettings
from shelfstat.operators import audits, changes, forecast, periods
from shelfstat.operators.clean import clean_sell_through, observed_weeks, parse_sales_rows
from shelfstat.operators.aggregates import average_price, forecast_input
from shelfstat.plans.sell_through import included_sales, raw_rows


def run_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product line's sales change by price, volume and range of articles."""
    return changes.growth_drivers(included_sales(raw_rows(spark, data_dir)))


def run_same_week_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 52 calendar weeks of every product line beside the same weeks a year earlier."""
    raw = raw_rows(spark, data_dir)
    return changes.same_week_last_year(parse_sales_rows(raw), weeks_from=observed_weeks(raw))


def run_growth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year-over-year table as it stood in every observed week."""
    raw = raw_rows(spark, data_dir)
    return changes.growth_history(clean_sell_through(raw), weeks_from=observed_weeks(raw))


def run_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each product line's units react to price."""
    return changes.price_response(included_sales(raw_rows(spark, data_dir)))


def run_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar weeks missing from a retailer's reports of a product line."""
    return audits.reporting_gaps(parse_sales_rows(raw_rows(spark, data_dir)))


def run_franchise_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines split over several spellings, and what each spelling sold."""
    return audits.spellings(clean_sell_through(raw_rows(spark, data_dir)))


def calendar_series(raw: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    """Included units of every product line by calendar week, as model series (ID, ds, y).

    Each row moves to the Sunday that ends its week after copies were removed,
    and the periods rank those Sundays.
    """
    cols = settings.columns
    to_sunday = lambda df: df.withColumn(cols.week, changes.calendar_week(F.col(f"`{cols.week}`")))
    clean = to_sunday(clean_sell_through(raw, cols))
    labelled = periods.label_periods(clean, settings, weeks_from=to_sunday(observed_weeks(raw, cols)))
    weekly = forecast_input(average_price(periods.included_rows(labelled, settings), settings), settings)
    return forecast.as_series(weekly, cols.franchise, cols.week, "Sum_Units")


def run_next_year_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product line's units in the last 52 weeks beside those forecast for the next 52."""
    return forecast.outlook(calendar_series(raw_rows(spark, data_dir))).withColumnRenamed("ID", "franchise")


def run_unusual_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a product line sold far more or less than its trend and season explain."""
    found = forecast.unusual_points(calendar_series(raw_rows(spark, data_dir)))
    names = {"ds": "week", "ID": "franchise", "y": "Units", "yhat": "Expected_Units", "deviation": "Deviation", "spread": "Spread"}
    return found.select(*[F.col(name).alias(new) for name, new in names.items()])
