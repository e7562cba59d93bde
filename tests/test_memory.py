"""Jobs over large feeds keep little in memory: rows are spread before copies are looked for."""

from __future__ import annotations

import pytest

from shelfstat.plans import analysis, reports, sell_through

QUERIES = {
    "duplicate_count": sell_through.run_duplicate_count,
    "growth_history": analysis.run_growth_history,
    "clean_sell_through": sell_through.run_clean_sell_through,
    "franchise_spellings": analysis.run_franchise_spellings,
    "label_periods": sell_through.run_label_periods,
    "next_year_outlook": analysis.run_next_year_outlook,
    "unusual_weeks": analysis.run_unusual_weeks,
    "run_metrics": sell_through.run_run_metrics,
    "null_profile": sell_through.run_null_profile,
    "quality_summary": sell_through.run_quality_summary,
    "same_week_last_year": analysis.run_same_week_last_year,
    "week_coverage": sell_through.run_week_coverage,
    "negative_counts": sell_through.run_negative_counts,
}
RAW = "week_end string, week string, year int, retailer string, franchise string, sku string, description string, stores int, st_units string, st_retail_usd string"


def steps(df, capsys) -> list[str]:
    """The lines of the query's plan that handle whole rows, last step first."""
    capsys.readouterr()
    df.explain()
    lines = capsys.readouterr().out.splitlines()
    return [line for line in lines if "description#" in line and ("Aggregate(" in line or "Exchange hashpartitioning(" in line)]


@pytest.fixture()
def feed(spark, scratch) -> str:
    """Three rows made up for the test, two of them copies once their units are read."""
    row = ("2024-01-07", "W01", 2024, "Shop", "Line", "A1", "soap", 3)
    rows = [(*row, "10", "5"), (*row, "10.0", "5"), (*row, "11", "5")]
    spark.createDataFrame(rows, RAW).write.parquet(f"{scratch}/sell_through_raw.parquet")
    return scratch


@pytest.mark.parametrize("name", QUERIES)
def test_copies_meet_before_they_are_removed(spark, feed, capsys, name):
    found = steps(QUERIES[name](spark, feed), capsys)
    assert any("Aggregate(" in line for line in found)
    assert "Exchange" in found[-1]


def test_the_report_removes_copies_in_the_same_way(spark, feed, capsys, monkeypatch):
    found = {}
    stage = reports.stage
    monkeypatch.setattr(reports, "stage", lambda df, name: found.update({name: steps(df, capsys)}) or stage(df, name))
    lines = reports.sales_qa_report(spark.read.parquet(f"{feed}/sell_through_raw.parquet"), f"{feed}/report")
    assert lines.first()["Value"] == "1"
    assert "Exchange" in found["labelled"][-1]
