"""Workbook files decoded on executors give the same rows as the sheet."""

from __future__ import annotations

import datetime as dt

from shelfstat.config import ReportSettings
from shelfstat.operators import growth, periods, quality
from shelfstat.operators.clean import drop_exact_duplicates, parse_sales_rows
from shelfstat.plans import workbooks as jobs
from shelfstat.sources import workbooks as wb

from tests import golden
from tests.xlsx import build

HEADER = ["Week End", "Week", "Franchise", "SKU", "ST_Units", "ST_Retail_$"]
SETTINGS = ReportSettings(period_weeks=2)
DECOY = ("Notes", [["Export notes, not data"], [("n", "42")]])


def _cells(row):
    week_end, week, franchise, sku, units, sales = row
    if week_end == "2024-01-07":
        first = ("date", "45298")  # a date-styled serial
    else:
        first = ("inline", week_end)
    sales_cell = ("formula", "E1*10", sales) if sales == "120" else sales
    return [first, week, franchise, ("inline", sku), units, sales_cell]


def golden_files():
    """The twelve sheet rows over three files; rows 1 and 2 in different files."""
    rows = [_cells(r) for r in golden.ROWS]
    parts = [[rows[0], rows[2], rows[3], rows[4]], [rows[1], rows[5], rows[6], rows[7]], [rows[8], rows[9], rows[10], rows[11]]]
    return [(f"landing/file{i}.xlsx", build([DECOY, ("Raw Data_Cleaned", [HEADER, *p])])) for i, p in enumerate(parts)]


def files_frame(spark, files):
    return spark.createDataFrame(files, "path string, content binary")


def test_decoded_rows_match_the_sheet(spark):
    decoded = wb.decode_workbooks(files_frame(spark, golden_files()))
    rows = wb.sheet_rows(decoded).collect()
    assert len(rows) == 12
    by_key = {(r["path"], r["row"]): r for r in rows}
    first = by_key[("landing/file0.xlsx", 2)]
    assert (first["week_end"], first["franchise"], first["st_units"], first["st_retail_usd"], first["year"]) == (
        "2024-01-14", "A", "10", "100", None,
    )
    serial = by_key[("landing/file0.xlsx", 4)]
    assert serial["week_end"] == "2024-01-07"
    cached = [r for r in rows if r["st_retail_usd"] == "120"]
    assert len(cached) == 1
    missing = [r for r in rows if r["franchise"] is None]
    assert len(missing) == 1


def test_workbook_rows_give_the_golden_tables(spark, scratch):
    decoded = wb.decode_workbooks(files_frame(spark, golden_files()))
    sales = wb.sales_rows(wb.sheet_rows(decoded))
    parsed = parse_sales_rows(sales)
    table = growth.analytical_table(periods.label_included(parsed, SETTINGS), SETTINGS)
    assert {r["franchise"]: tuple(r[1:]) for r in table.collect()} == golden.ANALYTICAL
    labelled = periods.label_periods(drop_exact_duplicates(parsed), SETTINGS, weeks_from=parsed)
    lines = quality.quality_summary(quality.quality_grain(labelled, SETTINGS), parsed, SETTINGS).collect()
    want = [(m.replace("ST_Units", "st_units").replace("ST_Retail_$", "st_retail_usd"), v) for m, v in golden.QUALITY]
    assert [tuple(r) for r in lines] == want


def test_date_systems_errors_and_missing_sheets(spark, scratch):
    sheet = [HEADER + ["Year"], [("date", "43836"), "W02", "A", ("inline", "s1"), ("n", "1"), ("error", "#DIV/0!"), ("n", "2024")]]
    files = [
        ("landing/mac.xlsx", build([("Raw Data_Cleaned", sheet)], date1904=True)),
        ("landing/pc.xlsx", build([("Raw Data_Cleaned", sheet)])),
        ("landing/renamed.xlsx", build([DECOY, ("Raw Data", sheet)])),
        ("landing/broken.xlsx", b"not a zip file"),
    ]
    frame = files_frame(spark, files)
    rows = {r["path"]: r for r in jobs.ingest_workbooks(frame, scratch).collect()}
    assert rows["landing/mac.xlsx"]["week_end"] == "2024-01-07"  # 43836 days after 1904-01-01
    assert rows["landing/pc.xlsx"]["week_end"] == "2020-01-06"
    assert rows["landing/pc.xlsx"]["st_retail_usd"] is None  # error cell
    assert rows["landing/pc.xlsx"]["year"] == "2024"
    assert set(rows) == {"landing/mac.xlsx", "landing/pc.xlsx"}
    errors = {r["path"]: r["kind"] for r in spark.read.parquet(f"{scratch}/{jobs.ERRORS_TABLE}").collect()}
    assert errors == {"landing/renamed.xlsx": "missing_sheet", "landing/broken.xlsx": "unreadable"}
    missing = wb.workbook_sheets(frame).collect()
    names = {r["path"]: r["sheets"] for r in missing}
    assert names["landing/renamed.xlsx"] == ["Notes", "Raw Data"]
    assert names["landing/broken.xlsx"] is None


def test_serials():
    assert wb.serial_to_date(45298, False) == "2024-01-07"
    assert wb.serial_to_date(45298.75, False) == "2024-01-07"
    assert wb.serial_to_date(1, False) == "1900-01-01"
    assert wb.serial_to_date(0, True) == "1904-01-01"
    assert wb.normalize_header("ST_Retail_$") == "st_retail_usd"
    assert wb.normalize_header("Week End") == "week_end"
    assert dt.date(2024, 1, 7).isoformat() == "2024-01-07"


def test_workbook_reports(spark, scratch):
    from shelfstat.plans import reports

    frame = files_frame(spark, golden_files())
    qa_dir, model_dir = f"{scratch}/qa", f"{scratch}/model"
    lines = reports.sales_qa_report(jobs.workbook_sales(frame, qa_dir), qa_dir, SETTINGS).collect()
    want = [(m.replace("ST_Units", "st_units").replace("ST_Retail_$", "st_retail_usd"), v) for m, v in golden.QUALITY]
    assert [tuple(r) for r in lines] == want
    table = spark.read.parquet(f"{qa_dir}/{reports.TABLES.analytical}")
    assert {r["franchise"]: tuple(r[1:]) for r in table.collect()} == golden.ANALYTICAL

    sales = jobs.workbook_sales(frame, model_dir)
    fitted = reports.forecast_report(sales, model_dir, SETTINGS)
    inputs = spark.read.parquet(f"{model_dir}/{reports.TABLES.forecast_input}")
    assert fitted.columns == ["ID", "ds", "y", "trend", "weekly", "yearly", "yhat"]
    want_rows = sorted((r["franchise"], r["week"], r["Sum_Units"]) for r in inputs.collect())
    assert sorted((r["ID"], r["ds"], r["y"]) for r in fitted.collect()) == want_rows
    points = {}
    for franchise, _, _ in want_rows:
        points[franchise] = points.get(franchise, 0) + 1
    # A series of one point is not fitted; its components stay null.
    assert all((r["yhat"] is not None) == (points[r["ID"]] >= 2) for r in fitted.collect())


def test_damaged_sheet_stops_no_other_file(spark):
    """The broken sheet is made up for the test: its text ends within a row."""
    import io
    import zipfile

    good = golden_files()[0]
    broken = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good[1])) as old, zipfile.ZipFile(broken, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            new.writestr(name, data[: len(data) * 2 // 3] if "sheet2" in name else data)
    decoded = wb.decode_workbooks(files_frame(spark, [good, ("landing/cut.xlsx", broken.getvalue())]))
    assert {r["path"] for r in wb.sheet_rows(decoded).collect()} == {good[0]}
    assert [tuple(r)[:2] for r in wb.file_errors(decoded).collect()] == [("landing/cut.xlsx", "unreadable")]


def test_overlong_year_is_null(spark):
    years = spark.createDataFrame([("20240107000",), ("2024",), ("x",)], "year string")
    assert [r[0] for r in years.select(wb.typed_year(years["year"])).collect()] == [None, 2024, None]
