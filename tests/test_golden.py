"""The twelve-row sheet through every operator, against worked answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfstat.config import WORKBOOK_HEADER, ReportSettings
from shelfstat.operators import aggregates as agg
from shelfstat.operators import growth, periods, quality
from shelfstat.operators.clean import clean_sell_through, drop_exact_duplicates, duplicate_count, parse_sales_rows
from shelfstat.plans import reports

from tests import golden

SETTINGS = ReportSettings(period_weeks=2, columns=WORKBOOK_HEADER)
COLS = WORKBOOK_HEADER


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def frames(spark):
    raw = golden.sheet(spark)
    parsed = parse_sales_rows(raw, COLS)
    clean = drop_exact_duplicates(parsed)
    labelled = periods.label_periods(clean, SETTINGS, weeks_from=parsed)
    included = periods.label_included(parsed, SETTINGS)
    return raw, parsed, clean, labelled, included


def test_cleaning_keeps_ten_rows_and_counts_two_copies(frames):
    raw, parsed, clean, labelled, included = frames
    assert clean.count() == 10
    assert duplicate_count(parsed).first()["duplicates"] == 2
    assert included.count() == 8
    assert periods.included_rows(labelled, SETTINGS).count() == 8


def test_labels_by_rank_among_distinct_weeks(frames):
    labelled = frames[3]
    got = {(r["Week"], r["Week Mapping"]) for r in labelled.select("Week", "Week Mapping").distinct().collect()}
    assert got == {
        (d("2024-01-14"), "TTM"),
        (d("2024-01-07"), "TTM"),
        (d("2023-12-31"), "LY"),
        (d("2023-12-10"), "LY"),
        (d("2023-12-03"), "PY"),
        (None, None),
    }
    flags = {r["Week Mapping"]: r["Include"] for r in labelled.select("Week Mapping", "Include").distinct().collect()}
    assert flags == {"TTM": "Include", "LY": "Include", "PY": "Exclude", None: "Exclude"}


def test_analytical_table(frames):
    included = frames[4]
    rows = growth.analytical_table(included, SETTINGS).collect()
    got = {r["Franchise"]: tuple(r[1:]) for r in rows}
    assert got == golden.ANALYTICAL
    ordered = [r["Franchise"] for r in growth.order_analytical(growth.analytical_table(included, SETTINGS), "Franchise").collect()]
    assert ordered == ["A", "B", "C", "D"]


def test_growth_parts_and_rank(frames):
    included = frames[4]
    table = growth.analytical_table(included, SETTINGS)
    rank = {r["Franchise"]: r["Position"] for r in growth.analytical_rank(table, "Franchise").collect()}
    assert rank == {"A": 1, "B": 2, "C": 3, "D": 4}
    totals = agg.period_franchise_totals(included, SETTINGS)
    merged = agg.merge_crosstabs(agg.crosstab_sales(totals, SETTINGS), agg.crosstab_units(totals, SETTINGS), "Franchise")
    assert {r["Franchise"]: tuple(r[1:]) for r in merged.collect()} == {k: v[:4] for k, v in golden.ANALYTICAL.items()}


def test_average_price(frames):
    rows = agg.average_price(frames[4], SETTINGS).orderBy("Week", "Franchise").collect()
    assert [(r[0].isoformat(), *r[1:]) for r in rows] == golden.AVG_PRICE


def test_summaries(frames):
    included = periods.ensure_year(frames[4], SETTINGS)
    fr = agg.franchise_summary(included, COLS).orderBy(F.col("Sales").desc()).collect()
    assert [tuple(r) for r in fr] == golden.FRANCHISE_SUMMARY
    yr = agg.year_summary(included, COLS).orderBy("Year").collect()
    assert [tuple(r) for r in yr] == golden.YEAR_SUMMARY
    pr = agg.period_summary(included, COLS).orderBy(F.col("Week Mapping").desc()).collect()
    assert [tuple(r) for r in pr] == golden.PERIOD_SUMMARY
    wk = agg.weekly_summary(included, COLS).orderBy(F.col("Week").desc()).collect()
    assert [(r[0].isoformat(), r[1], r[2]) for r in wk] == golden.WEEKLY_SUMMARY
    total = agg.overall_totals(included, COLS).first()
    assert (total["Units"], total["Sales"]) == (31.0, 1400.0)


def test_quality_lines_and_null_profile(frames):
    raw, parsed, clean, labelled, included = frames
    grain = quality.quality_grain(labelled, SETTINGS)
    lines = [tuple(r) for r in quality.quality_summary(grain, parsed, SETTINGS).collect()]
    assert lines == golden.QUALITY
    nulls = [tuple(r) for r in quality.null_profile(grain, SETTINGS).collect()]
    assert nulls == golden.NULLS
    neg = quality.negative_counts(grain).first()
    assert (neg["negative_units"], neg["negative_sales"]) == (3, 2)
    cov = quality.week_coverage(grain, SETTINGS).first()
    assert tuple(cov) == (5, 4, d("2024-01-14"), d("2023-12-03"))
    metrics = quality.run_metrics(grain, SETTINGS).first()
    assert tuple(metrics) == (8, 4)


def test_reconciliation(frames):
    rows = {r["summary"]: tuple(r[1:]) for r in agg.summary_reconciliation(periods.ensure_year(frames[4], SETTINGS), COLS).collect()}
    assert rows["period"] == (31.0, 1400.0, 0.0, 0.0)
    assert rows["week"] == (31.0, 1400.0, 0.0, 0.0)
    assert rows["franchise"] == (26.0, 400.0, 5.0, 1000.0)
    assert rows["year"] == (31.0, 1400.0, 0.0, 0.0)


def test_qa_report_writes_every_table(spark, scratch):
    raw = golden.sheet(spark)
    lines = reports.sales_qa_report(raw, scratch, SETTINGS)
    assert [tuple(r) for r in lines.collect()] == golden.QUALITY
    written = sorted(os.listdir(scratch))
    assert written == sorted(
        [
            "TTM_LY_Only", "CrossTab_Sales", "CrossTab_Units", "Analytical_Table", "Franchise_Summary",
            "Year_Summary", "WeekMapping_Summary", "Weekly_Summary", "Avg_Price", "Data_Quality", "Data_Quality_Nulls",
        ]
    )
    detail = spark.read.parquet(os.path.join(scratch, "TTM_LY_Only"))
    assert detail.columns == ["Week", "Week Mapping", "Franchise", "Sales", "Units", "Year", "Include"]
    assert detail.count() == 8
    nulls = [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "Data_Quality_Nulls")).collect()]
    assert sorted(nulls) == sorted(golden.NULLS)
    table = {r["Franchise"]: tuple(r[1:]) for r in spark.read.parquet(os.path.join(scratch, "Analytical_Table")).collect()}
    assert table == golden.ANALYTICAL
    # A rerun into the same folder is refused unless the caller asks to
    # replace; a replacing rerun leaves the same contents.
    with pytest.raises(Exception, match="already exists"):
        reports.sales_qa_report(raw, scratch, SETTINGS)
    reports.sales_qa_report(raw, scratch, SETTINGS, mode="overwrite")
    assert spark.read.parquet(os.path.join(scratch, "TTM_LY_Only")).count() == 8
    assert {r["Franchise"]: tuple(r[1:]) for r in spark.read.parquet(os.path.join(scratch, "Analytical_Table")).collect()} == golden.ANALYTICAL


def test_business_report(spark, scratch):
    table = reports.analytical_report(golden.sheet(spark), scratch, SETTINGS)
    assert {r["Franchise"]: tuple(r[1:]) for r in table.collect()} == golden.ANALYTICAL
    assert sorted(os.listdir(scratch)) == ["Analytical_Table", "Avg_Price", "Franchise_Summary", "Raw_Data"]
    raw_data = spark.read.parquet(os.path.join(scratch, "Raw_Data"))
    assert dict(raw_data.dtypes)["Week"] == "date"


def test_missing_column_fails_before_any_job(spark):
    raw = golden.sheet(spark).drop("ST_Units")
    with pytest.raises(ValueError, match="ST_Units"):
        reports.sales_qa_report(raw, "/nonexistent", SETTINGS)


def test_model_on_export_off_is_rejected(spark):
    settings = ReportSettings(period_weeks=2, columns=WORKBOOK_HEADER, export_forecast_input=False)
    with pytest.raises(ValueError, match="export"):
        reports.forecast_report(golden.sheet(spark), "/nonexistent", settings)


def test_clean_is_idempotent(frames):
    clean = frames[2]
    again = clean_sell_through(clean.withColumnRenamed("Week", "Week End"), COLS)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, clean.collect()))


def test_sums_of_the_largest_values(spark):
    from shelfstat.functions.totals import exact_sum, total

    rows = spark.createDataFrame([(1, 9e21), (1, 9e21), (2, 9e21)], "k int, v double")
    assert rows.groupBy("k").agg(exact_sum("v").alias("v")).agg(total("v")).first()[0] == 2.7e22
