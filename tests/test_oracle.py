"""Every SQL-expressible job equals its reference SQL on DuckDB."""

from __future__ import annotations

import os

import pytest

from shelfstat.plans import reports, series
from shelfstat.plans import sell_through as st
from shelfstat.plans import sell_through_sql as sql
from shelfstat.plans import series_sql

from tests.oracle import assert_same, duck

CASES = {
    "crosstab_sales": (st.run_crosstab_sales, sql.CROSSTAB_SALES_SQL),
    "crosstab_units": (st.run_crosstab_units, sql.CROSSTAB_UNITS_SQL),
    "analytical_table": (st.run_analytical_table, sql.ANALYTICAL_TABLE_SQL),
    "average_price": (st.run_average_price, sql.AVERAGE_PRICE_SQL),
    "overall_totals": (st.run_overall_totals, sql.OVERALL_TOTALS_SQL),
    "franchise_summary": (st.run_franchise_summary, sql.FRANCHISE_SUMMARY_SQL),
    "year_summary": (st.run_year_summary, sql.YEAR_SUMMARY_SQL),
    "weekly_summary": (st.run_weekly_summary, sql.WEEKLY_SUMMARY_SQL),
    "parse_week_end": (st.run_parse_week_end, sql.PARSE_WEEK_END_SQL),
    "parse_measure": (st.run_parse_measure, sql.PARSE_MEASURE_SQL),
    "clean_sell_through": (st.run_clean_sell_through, sql.CLEAN_SELL_THROUGH_SQL),
    "distinct_weeks": (st.run_distinct_weeks, sql.DISTINCT_WEEKS_SQL),
    "calendar_year_summary": (st.run_calendar_year_summary, sql.CALENDAR_YEAR_SUMMARY_SQL),
    "typed_clean_rows": (st.run_typed_clean_rows, sql.TYPED_CLEAN_ROWS_SQL),
    "duplicate_count": (st.run_duplicate_count, sql.DUPLICATE_COUNT_SQL),
    "merge_crosstabs": (st.run_merge_crosstabs, sql.MERGE_CROSSTABS_SQL),
    "franchise_growth": (st.run_franchise_growth, sql.FRANCHISE_GROWTH_SQL),
    "contribution_to_growth": (st.run_contribution_to_growth, sql.CONTRIBUTION_TO_GROWTH_SQL),
    "sales_distribution": (st.run_sales_distribution, sql.SALES_DISTRIBUTION_SQL),
    "analytical_rank": (st.run_analytical_rank, sql.ANALYTICAL_RANK_SQL),
    "quarter_over_quarter": (st.run_quarter_over_quarter, sql.QUARTER_OVER_QUARTER_SQL),
    "retailer_analytical_table": (st.run_retailer_analytical_table, sql.RETAILER_ANALYTICAL_TABLE_SQL),
    "sku_analytical_table": (st.run_sku_analytical_table, sql.SKU_ANALYTICAL_TABLE_SQL),
    "typed_analytical_report": (st.run_typed_analytical_report, sql.TYPED_ANALYTICAL_REPORT_SQL),
    "combined_analytical_table": (st.run_combined_analytical_table, sql.COMBINED_ANALYTICAL_TABLE_SQL),
    "retailer_average_price": (st.run_retailer_average_price, sql.RETAILER_AVERAGE_PRICE_SQL),
    "unparsed_values": (st.run_unparsed_values, sql.UNPARSED_VALUES_SQL),
    "null_profile": (st.run_null_profile, sql.NULL_PROFILE_SQL),
    "negative_counts": (st.run_negative_counts, sql.NEGATIVE_COUNTS_SQL),
    "week_coverage": (st.run_week_coverage, sql.WEEK_COVERAGE_SQL),
    "run_metrics": (st.run_run_metrics, sql.RUN_METRICS_SQL),
    "summary_reconciliation": (st.run_summary_reconciliation, sql.SUMMARY_RECONCILIATION_SQL),
    "quality_summary": (st.run_quality_summary, sql.QUALITY_SUMMARY_SQL),
    "typed_quality_summary": (st.run_typed_quality_summary, sql.TYPED_QUALITY_SUMMARY_SQL),
    "series_as_input": (reports.run_series_as_input, sql.SERIES_AS_INPUT_SQL),
    "forecast_dates": (series.run_forecast_dates, series_sql.FORECAST_DATES_SQL),
    "series_index": (series.run_series_index, series_sql.SERIES_INDEX_SQL),
}

REPORT_CASES = {
    "sales_qa_report": (reports.sales_qa_report, sql.QUALITY_SUMMARY_SQL),
    "analytical_report": (reports.analytical_report, sql.ANALYTICAL_TABLE_SQL),
    "forecast_input_export": (reports.forecast_input_export, sql.FORECAST_INPUT_EXPORT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, test_data_dir):
    data_dir = os.path.join(test_data_dir, request.param)
    return data_dir, duck(data_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, dataset, name):
    data_dir, con = dataset
    job, query = CASES[name]
    assert_same(job(spark, data_dir), con, query)


@pytest.mark.parametrize("name", sorted(REPORT_CASES))
def test_report_returns_reference_rows(spark, dataset, scratch, name):
    data_dir, con = dataset
    job, query = REPORT_CASES[name]
    raw = st.raw_rows(spark, data_dir)
    assert_same(job(raw, scratch), con, query)
