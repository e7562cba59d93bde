"""Jobs over the sell-through feeds: the exported sheet and the typed feed.

Plan shape shared by the included-rows jobs: the week lookup (top 104
distinct weeks, broadcast) filters the typed rows to the reported weeks
*before* the de-duplication shuffle, then one partial aggregate per output.
Quality jobs keep every row and read the small quality grain.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.config import ReportSettings
from shelfstat.operators import aggregates as agg
from shelfstat.operators import growth, periods, quality
from shelfstat.operators.clean import (
    clean_sell_through,
    drop_exact_duplicates,
    duplicate_count,
    observed_weeks,
    parse_sales_rows,
)
from shelfstat.sources.tables import read_table

RAW_TABLE = "sell_through_raw"
TYPED_TABLE = "sell_through_typed"
DEFAULT = ReportSettings()


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TYPED_TABLE)


def included_sales(raw: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Cleaned included rows with their period label."""
    weeks = observed_weeks(raw, settings.columns)
    return periods.label_included(parse_sales_rows(raw, settings.columns), settings, weeks_from=weeks)


def labelled_sales(raw: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Every cleaned row with its period label and Include flag."""
    parsed = parse_sales_rows(raw, settings.columns)
    weeks = observed_weeks(raw, settings.columns)
    return periods.label_periods(drop_exact_duplicates(parsed), settings, weeks_from=weeks)


def sales_grain(raw: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    return quality.quality_grain(labelled_sales(raw, settings), settings)


# Cleaning and parsing -------------------------------------------------------


def run_clean_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated rows of the exported sheet."""
    return clean_sell_through(raw_rows(spark, data_dir))


def run_parse_week_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw week-end text and the date it denotes, or null."""
    return quality.parsed_week_ends(raw_rows(spark, data_dir))


def run_parse_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw units or dollars text and its number, or null."""
    return quality.parsed_measures(raw_rows(spark, data_dir))


def run_distinct_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observed weeks; the same set before and after de-duplication."""
    return periods.distinct_weeks(observed_weeks(raw_rows(spark, data_dir)))


def run_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_count(parse_sales_rows(raw_rows(spark, data_dir)))


def run_unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparsed_values(raw_rows(spark, data_dir))


def run_typed_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed: dates without time, non-finite numbers null, copies removed."""
    return clean_sell_through(typed_rows(spark, data_dir))


# Periods ----------------------------------------------------------------------


def run_week_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and period label of every distinct week."""
    return periods.week_periods(parse_sales_rows(raw_rows(spark, data_dir)))


def run_label_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row with its period label and Include flag."""
    return labelled_sales(raw_rows(spark, data_dir))


def run_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Included rows in report columns: week, label, line, Sales, Units, year."""
    return periods.sales_detail(included_sales(raw_rows(spark, data_dir)))


# Year-over-year ---------------------------------------------------------------


def run_period_franchise_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.period_franchise_totals(included_sales(raw_rows(spark, data_dir)))


def run_crosstab_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = agg.period_franchise_totals(included_sales(raw_rows(spark, data_dir)))
    return agg.crosstab_sales(totals)


def run_crosstab_units(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = agg.period_franchise_totals(included_sales(raw_rows(spark, data_dir)))
    return agg.crosstab_units(totals)


def run_merge_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = agg.period_franchise_totals(included_sales(raw_rows(spark, data_dir)))
    return agg.merge_crosstabs(agg.crosstab_sales(totals), agg.crosstab_units(totals), DEFAULT.columns.franchise)


def run_analytical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year table per product line (the flagship report)."""
    return growth.analytical_table(included_sales(raw_rows(spark, data_dir)))


def run_franchise_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    table = growth.analytical_table(included_sales(raw_rows(spark, data_dir)))
    return table.select("franchise", "Sales_Growth", "Units_Growth")


def run_contribution_to_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    table = growth.analytical_table(included_sales(raw_rows(spark, data_dir)))
    return table.select("franchise", "CTG")


def run_sales_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    table = growth.analytical_table(included_sales(raw_rows(spark, data_dir)))
    return table.select("franchise", "Distribution")


def run_analytical_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.analytical_rank(growth.analytical_table(included_sales(raw_rows(spark, data_dir))))


def run_quarter_over_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year-over-year table with 13-week periods."""
    settings = replace(DEFAULT, period_weeks=13)
    return growth.analytical_table(included_sales(raw_rows(spark, data_dir), settings), settings)


def run_retailer_analytical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.analytical_table(included_sales(raw_rows(spark, data_dir)), DEFAULT, key="retailer")


def run_sku_analytical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.analytical_table(included_sales(raw_rows(spark, data_dir)), DEFAULT, key="sku")


def run_typed_analytical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.analytical_table(included_sales(typed_rows(spark, data_dir)))


COMBINED_COLUMNS = ("week", "year", "retailer", "franchise", "sku", "st_units", "st_retail_usd")


def combined_included(raw: DataFrame, typed: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Included rows of both feeds; periods rank the weeks of both together.

    Each feed is de-duplicated on its own; no row merges across feeds.
    """
    cols = settings.columns
    raw_parsed = parse_sales_rows(raw, cols)
    typed_parsed = parse_sales_rows(typed, cols)
    weeks = observed_weeks(raw, cols).unionByName(observed_weeks(typed, cols))
    keep = [*COMBINED_COLUMNS, cols.period, cols.include]
    raw_inc = periods.label_included(raw_parsed, settings, weeks_from=weeks).select(*[F.col(f"`{c}`") for c in keep])
    typed_inc = periods.label_included(typed_parsed, settings, weeks_from=weeks).select(*[F.col(f"`{c}`") for c in keep])
    return raw_inc.unionByName(typed_inc)


def run_combined_analytical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.analytical_table(combined_included(raw_rows(spark, data_dir), typed_rows(spark, data_dir)))


# Price and summaries --------------------------------------------------------


def run_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.average_price(included_sales(raw_rows(spark, data_dir)))


def run_retailer_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.average_price(included_sales(raw_rows(spark, data_dir)), DEFAULT, extra_keys=("retailer",))


def run_overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.overall_totals(included_sales(raw_rows(spark, data_dir)))


def run_franchise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.franchise_summary(included_sales(raw_rows(spark, data_dir)))


def run_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.year_summary(included_sales(raw_rows(spark, data_dir)))


def run_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.period_summary(included_sales(raw_rows(spark, data_dir)))


def run_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.weekly_summary(included_sales(raw_rows(spark, data_dir)))


def run_calendar_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary by calendar year of the week, ignoring the feed's own year.

    The feed's year column is dropped before cleaning, so it does not take
    part in de-duplication either.
    """
    raw = raw_rows(spark, data_dir).drop(DEFAULT.columns.year)
    return agg.year_summary(periods.ensure_year(included_sales(raw)))


def run_summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.summary_reconciliation(included_sales(raw_rows(spark, data_dir)))


# Data quality -----------------------------------------------------------------


def run_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(sales_grain(raw_rows(spark, data_dir)))


def run_negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_counts(sales_grain(raw_rows(spark, data_dir)))


def run_week_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.week_coverage(sales_grain(raw_rows(spark, data_dir)))


def run_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_metrics(sales_grain(raw_rows(spark, data_dir)))


def run_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine data-quality lines of the exported sheet."""
    raw = raw_rows(spark, data_dir)
    return quality.quality_summary(sales_grain(raw), parse_sales_rows(raw))


def run_typed_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_rows(spark, data_dir)
    return quality.quality_summary(sales_grain(typed), parse_sales_rows(typed))
