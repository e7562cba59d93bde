"""Growth explained and the feed checked: against reference SQL, laws between the tables, and worked rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfstat.config import ReportSettings
from shelfstat.operators import audits, changes
from shelfstat.plans import analysis, sell_through
from shelfstat.plans import analysis_sql as sql

from tests.oracle import assert_same, duck

ROUNDED = {
    "growth_drivers": (analysis.run_growth_drivers, sql.GROWTH_DRIVERS_SQL, 4),
    "same_week_last_year": (analysis.run_same_week_last_year, sql.SAME_WEEK_LAST_YEAR_SQL, None),
    "growth_history": (analysis.run_growth_history, sql.GROWTH_HISTORY_SQL, None),
    "price_response": (analysis.run_price_response, sql.PRICE_RESPONSE_SQL, 8),
    "reporting_gaps": (analysis.run_reporting_gaps, sql.REPORTING_GAPS_SQL, None),
    "franchise_spellings": (analysis.run_franchise_spellings, sql.FRANCHISE_SPELLINGS_SQL, None),
}
SALES = "week date, franchise string, sku string, st_units double, st_retail_usd double, `Week Mapping` string"


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def rounded(df, places):
    return df.select(*[F.round(f.name, places).alias(f.name) if places and f.dataType.typeName() == "double" else f.name for f in df.schema.fields])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ROUNDED))
def test_job_equals_reference_sql(spark, test_data_dir, folder, name):
    data_dir = os.path.join(test_data_dir, folder)
    job, query, places = ROUNDED[name]
    assert_same(rounded(job(spark, data_dir), places), duck(data_dir), query)


def test_effects_and_history_agree_with_the_yearly_table(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    table = {r["franchise"]: r for r in sell_through.run_analytical_table(spark, data_dir).collect()}
    drivers = {r["franchise"]: r for r in analysis.run_growth_drivers(spark, data_dir).collect()}
    assert drivers.keys() == table.keys()
    for name, r in drivers.items():
        assert r["Sales_Change"] == pytest.approx(table[name]["TTM_Sales"] - table[name]["LY_Sales"], abs=1e-6)
        assert r["Price_Effect"] + r["Volume_Effect"] + r["Range_Effect"] == pytest.approx(r["Sales_Change"], abs=1e-6)
    history = analysis.run_growth_history(spark, data_dir)
    newest = history.where(F.col("week") == history.agg(F.max("week")).scalar()).drop("week")
    assert {r["franchise"]: tuple(r) for r in newest.collect()} == {name: tuple(r) for name, r in table.items()}


def test_price_volume_and_range(spark):
    rows = [
        (None, "A", "kept", 10.0, 100.0, "LY"), (None, "A", "kept", 12.0, 144.0, "TTM"),
        (None, "A", "new", 5.0, 50.0, "TTM"), (None, "A", "gone", 2.0, 30.0, "LY"), (None, "A", None, None, 7.0, "TTM"),
        (None, None, "kept", 1.0, 1.0, "TTM"),
    ]
    found = changes.growth_drivers(spark.createDataFrame(rows, SALES)).collect()
    assert [tuple(r) for r in found] == [("A", 71.0, 24.0, 20.0, 27.0)]


def test_units_that_follow_price_exactly(spark):
    rows = [(d("2024-01-07") + dt.timedelta(7 * n), "A", sku, 60.0 * size / price, 60.0 * size, "TTM") for sku, size in (("s", 1), ("t", 50)) for n, price in enumerate((1, 2, 3, 4))]
    rows += [(d("2024-01-07"), "B", "s", 2.0, 4.0, "TTM"), (d("2024-01-14"), "B", "s", 4.0, 8.0, "TTM"), (d("2024-01-14"), "C", "s", 0.0, 8.0, "TTM")]
    found = {r["franchise"]: r for r in changes.price_response(spark.createDataFrame(rows, SALES)).collect()}
    assert found["A"]["Elasticity"] == pytest.approx(-1) and found["A"]["Points"] == 8
    assert found["B"]["Elasticity"] is None and "C" not in found


def test_weeks_meet_their_partner_across_gaps(spark):
    rows = [
        (d("2024-01-07"), "A", "s", 6.0, 60.0, None), (d("2023-01-07"), "A", "s", 4.0, 40.0, None), (d("2023-01-08"), "A", "s", -1.0, None, None),
        (d("2023-01-15"), "A", "s", 9.0, 90.0, None), (d("2022-01-09"), "A", "s", 9.0, 90.0, None), (d("2023-12-31"), None, "s", 9.0, 90.0, None),
    ]
    found = {r["week"]: tuple(r)[2:] for r in changes.same_week_last_year(spark.createDataFrame(rows, SALES)).collect()}
    assert found == {d("2024-01-07"): (6.0, 3.0, 60.0, 40.0, 1.0, 0.5), d("2023-01-15"): (9.0, 0.0, 90.0, 0.0, None, None)}


def test_history_ranks_the_weeks_known_then(spark):
    rows = [(d(day), "A", "s", 1.0, sales, None) for day, sales in (("2024-01-07", 10.0), ("2024-01-14", 20.0), ("2024-02-04", 40.0))]
    found = changes.growth_history(spark.createDataFrame(rows, SALES), ReportSettings(period_weeks=1)).orderBy("week").collect()
    assert [(r["LY_Sales"], r["TTM_Sales"], r["Sales_Growth"]) for r in found] == [(0.0, 10.0, None), (10.0, 20.0, 1.0), (20.0, 40.0, 1.0)]


def test_gaps_are_whole_calendar_weeks(spark):
    days = ["2024-01-06", "2024-01-07", "2024-01-14", "2024-02-03", "2024-02-11", "2024-02-25"]
    rows = [("R", "A", d(day)) for day in days] + [("R", "B", d("2024-01-07")), (None, "A", d("2020-01-05")), ("S", "A", None)]
    found = audits.reporting_gaps(spark.createDataFrame(rows, "retailer string, franchise string, week date")).orderBy("first_missing").collect()
    assert [tuple(r)[2:] for r in found] == [(d("2024-01-21"), d("2024-01-28"), 2), (d("2024-02-18"), d("2024-02-18"), 1)]


def test_main_spelling_has_most_rows(spark):
    composed, apart = "Cr\u00e8me", "Cre\u0300me"
    names = [composed, apart, apart, "cr\u00e8me ", "Creme", "B b", "b b", "b  b", None]
    rows = [(None, name, "s", 1.0, None, None) for name in names]
    found = {r["franchise"]: tuple(r)[1:] for r in audits.spellings(spark.createDataFrame(rows, SALES)).collect()}
    assert found == {
        composed: (apart, 1, 1.0, 0.0), apart: (apart, 2, 2.0, 0.0), "cr\u00e8me ": (apart, 1, 1.0, 0.0),
        "B b": ("B b", 1, 1.0, 0.0), "b b": ("B b", 1, 1.0, 0.0),
    }
