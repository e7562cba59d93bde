"""Published sets of tables and workbooks that restate one another, on small worked files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shelfstat.config import WORKBOOK_HEADER, ReportSettings
from shelfstat.plans import reports
from shelfstat.plans import workbooks as jobs
from shelfstat.sources.published import current_run, publish, read_published

from tests import golden
from tests.xlsx import build

HEADER = ["Week End", "Week", "Franchise", "SKU", "ST_Units", "ST_Retail_$", "Year"]
SETTINGS = ReportSettings(period_weeks=2, columns=WORKBOOK_HEADER)


def book(*rows, header=HEADER, sheet="Raw Data_Cleaned"):
    return build([("Notes", [["x"]]), (sheet, [header, *[list(row) for row in rows]])])


def sale(day, franchise, sku, units, sales):
    return (day, "W1", franchise, sku, units, sales, "2024")


def landed(spark, *files):
    """Files in the order in which they landed; the table lists them the other way round."""
    start = dt.datetime(2024, 2, 1)
    rows = [(path, start + dt.timedelta(hours=n), content) for n, (path, content) in enumerate(files)]
    return spark.createDataFrame(rows[::-1], "path string, modified_at timestamp, content binary")


@pytest.fixture()
def exports(spark):
    return landed(
        spark,
        ("b.xlsx", book(sale("2024-01-07", "A", "s1", "10", "100"), sale("2024-01-07", "A", "s1", "10.0", "100"), sale("2024-01-07", "A", "s2", "1", "x"))),
        ("lost.xlsx", book(sheet="Raw Data")),
        ("a.xlsx", book(sale("2024-01-07", "A", "s1", "12", "110"), sale("2024-01-07", "A", "s2", "1", None), sale("2023-12-31", "B", "s3", "5", "50"))),
        ("torn.xlsx", b"not a workbook"),
        ("c.xlsx", book(sale("2024-01-07", "A", "s1", "7", "70"), sale("2024-01-07", "A", "s1", "1", "10"), sale(None, "A", "s1", "9", "90"))),
    )


def test_readers_see_one_whole_run(spark, scratch):
    def write(rows, broken=False):
        def run(folder):
            spark.range(rows).write.parquet(f"{folder}/one")
            if broken:
                raise RuntimeError("stopped")
            spark.range(rows).write.parquet(f"{folder}/two")
            return folder

        return run

    assert current_run(spark, scratch) is None
    with pytest.raises(FileNotFoundError):
        read_published(spark, scratch, "one")
    for rows in (3, 5):
        assert publish(spark, scratch, write(rows)) == current_run(spark, scratch)
        assert [df.count() for df in read_published(spark, scratch, "one", "two")] == [rows, rows]
        with pytest.raises(RuntimeError):
            publish(spark, scratch, write(9, broken=True))
        assert [df.count() for df in read_published(spark, scratch, "one", "two")] == [rows, rows]


def test_report_tables_replace_earlier_ones_in_report_order(spark, scratch):
    sheet = golden.sheet(spark)
    for raw in (sheet.limit(4), sheet):
        publish(spark, scratch, lambda folder: reports.sales_qa_report(raw, folder, SETTINGS))
    names = ("TTM_LY_Only", "Analytical_Table", "Franchise_Summary", "Weekly_Summary", "Data_Quality", "Avg_Price")

    def written(df):
        """Rows in the order of the files and of the rows within them."""
        return [row for file in sorted(df.inputFiles()) for row in spark.read.parquet(file).coalesce(1).collect()]

    detail, analytical, franchise, weekly, lines, price = map(written, read_published(spark, scratch, *names))
    assert [r["Franchise"] for r in analytical] == ["A", "B", "C", "D"]
    assert [tuple(r) for r in franchise] == golden.FRANCHISE_SUMMARY
    assert [r["Week"].isoformat() for r in weekly] == [week for week, *_ in golden.WEEKLY_SUMMARY]
    assert [r["Week"] for r in detail] == sorted((r["Week"] for r in detail), reverse=True) and len(detail) == 8
    assert [tuple(r) for r in lines] == golden.QUALITY
    assert [(r["Week"].isoformat(), r["Franchise"]) for r in price] == [row[:2] for row in golden.AVG_PRICE]


def test_last_export_of_an_article_counts(spark, scratch, exports):
    exports.write.parquet(f"{scratch}/workbooks.parquet")
    found = {(r["week"].isoformat(), r["sku"]): tuple(r)[3:] for r in jobs.run_restated_sales(spark, scratch).collect()}
    assert found == {
        ("2024-01-07", "s1"): ("c.xlsx", 8.0, 80.0, 3, -4.0, -30.0),
        ("2024-01-07", "s2"): ("a.xlsx", 1.0, 0.0, 2, 0.0, 0.0),
        ("2023-12-31", "s3"): ("a.xlsx", 5.0, 50.0, 1, None, None),
    }


def test_log_names_what_each_file_added(spark, scratch, exports):
    exports.write.parquet(f"{scratch}/workbooks.parquet")
    found = {r["path"]: tuple(r)[1:] for r in jobs.run_workbook_load_log(spark, scratch).collect()}
    january, december = dt.date(2024, 1, 7), dt.date(2023, 12, 31)
    assert found == {
        "b.xlsx": ("loaded", 3, 1, 2, january, january, 11.0, 100.0),
        "lost.xlsx": ("sheet missing", 0, 0, 0, None, None, 0.0, 0.0),
        "a.xlsx": ("loaded", 3, 1, 2, december, january, 17.0, 160.0),
        "torn.xlsx": ("unreadable", 0, 0, 0, None, None, 0.0, 0.0),
        "c.xlsx": ("loaded", 3, 1, 3, january, january, 17.0, 170.0),
    }


def test_revisions_compare_two_published_reports(spark, scratch, exports):
    found = {r["franchise"]: tuple(r)[1:] for r in jobs.revised_report(exports, scratch).collect()}
    # All weeks are among the newest 52, so everything is current sales.
    assert found == {"A": (0.0, 0.0, 210.0, 290.0, None, None), "B": (0.0, 0.0, 50.0, 50.0, None, None)}
    table, = read_published(spark, scratch, "Analytical_Table")
    assert {r["franchise"]: r["TTM_Sales"] for r in table.collect()} == {"A": 290.0, "B": 50.0}
    alone = jobs.revised_report(exports.where("path in ('c.xlsx', 'lost.xlsx')"), f"{scratch}/alone").collect()
    assert [tuple(r) for r in alone] == [("A", None, 0.0, None, 80.0, None, None)]


def test_workbooks_with_any_columns(spark, scratch):
    header = ["Store Name", "Franchise", "Week End", "ST_Units", "ST_Retail_$", "Week", "Year", "SKU"]
    row = ("North", "A", ("date", "45298"), "3", "30", "W9", "1999", None)
    files = landed(
        spark,
        ("x.xlsx", book(row, row, ("South", *row[1:]), header=header)),
        ("y.xlsx", book(row, header=header)),
        ("z.xlsx", book(("3.0", "30", "A", "2024-01-07", "North"), header=["ST_Units", "ST_Retail_$", "Franchise", "Week End", "Store Name"])),
        ("lost.xlsx", book(sheet="Raw Data")),
    )
    rows = publish(spark, scratch, lambda folder: jobs.folder_report(files, folder, fmt="json"))
    expected = [(dt.date(2024, 1, 7), 2024, "A", 3.0, 30.0, {"store_name": store}) for store in ("North", "South")]
    assert sorted(map(tuple, rows.collect()), key=str) == expected
    table, detail = read_published(spark, scratch, "Analytical_Table", "Raw_Data", fmt="json")
    assert [(r["franchise"], r["TTM_Sales"]) for r in table.collect()] == [("A", 60.0)] and detail.count() == 2
    errors, = read_published(spark, scratch, jobs.ERRORS_TABLE)
    assert [r["path"] for r in errors.collect()] == ["lost.xlsx"]
    assert os.path.exists(current_run(spark, scratch))
