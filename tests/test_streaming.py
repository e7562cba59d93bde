"""Streaming jobs end equal to the batch jobs, however rows are batched."""

from __future__ import annotations

import os

from shelfstat.config import ReportSettings
from shelfstat.operators.clean import clean_sell_through
from shelfstat.streaming import sell_through as stream
from shelfstat.streaming import workbooks as wbstream

from tests import golden
from tests.test_workbooks import golden_files

SETTINGS = ReportSettings(period_weeks=2)
LOWER = ["week_end", "week", "franchise", "sku", "st_units", "st_retail_usd"]


def sheet(spark):
    return golden.sheet(spark).toDF(*LOWER)


def land(spark, folder, parts):
    """Write each list of sheet row indexes as its own Parquet file."""
    df = sheet(spark)
    rows = df.collect()
    for i, idx in enumerate(parts):
        spark.createDataFrame([rows[j] for j in idx], df.schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i}")
        )


def source(spark, folder):
    schema = sheet(spark).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


# Rows 0 and 1 (equal once cleaned) arrive in different batches, as do 7 and 8.
PARTS = [[0, 2, 3, 4, 7], [1, 5, 6, 8], [9, 10, 11]]


def test_clean_stream_keeps_each_distinct_row_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, PARTS)
    out = stream.stream_clean_rows(source(spark, landing), os.path.join(scratch, "out"), SETTINGS)
    batch = clean_sell_through(sheet(spark))
    assert sorted(map(repr, out.collect())) == sorted(map(repr, batch.collect()))
    assert out.count() == 10


def test_analytical_stream_resumes_without_double_counting(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    land(spark, landing, PARTS[:2])
    stream.stream_analytical_table(source(spark, landing), out, SETTINGS)
    # More files land; the rerun resumes from the checkpoint.
    land(spark, landing, PARTS)
    table = stream.stream_analytical_table(source(spark, landing), out, SETTINGS)
    assert {r["franchise"]: tuple(r[1:]) for r in table.collect()} == golden.ANALYTICAL
    again = stream.stream_analytical_table(source(spark, landing), out, SETTINGS)
    assert {r["franchise"]: tuple(r[1:]) for r in again.collect()} == golden.ANALYTICAL


def test_quality_stream_counts_late_copies(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, PARTS)
    lines = stream.stream_quality_summary(source(spark, landing), os.path.join(scratch, "out"), SETTINGS).collect()
    want = {m.replace("ST_Units", "st_units").replace("ST_Retail_$", "st_retail_usd"): v for m, v in golden.QUALITY}
    assert {r["Metric"]: r["Value"] for r in lines} == want


def test_weekly_totals_stream(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, PARTS)
    totals = stream.stream_weekly_totals(source(spark, landing), os.path.join(scratch, "out"), SETTINGS)
    got = {(r["week"].isoformat(), r["franchise"]): (r["Units"], r["Sales"]) for r in totals.collect()}
    assert got == {
        ("2024-01-14", "A"): (20.0, 200.0),
        ("2024-01-07", "A"): (-2.0, -20.0),
        ("2024-01-07", "B"): (0.0, 60.0),
        ("2023-12-31", "A"): (12.0, 120.0),
        ("2023-12-31", "C"): (0.0, 80.0),
        ("2023-12-10", "D"): (-4.0, -40.0),
        ("2023-12-03", "A"): (-1.0, 0.0),
    }


def test_workbook_stream_reads_each_file_once(spark, scratch):
    files = golden_files()
    landing = os.path.join(scratch, "files")
    schema = "path string, content binary"
    spark.createDataFrame(files[:2], schema).write.parquet(os.path.join(landing, "a"))
    # The second landing repeats a file already seen.
    spark.createDataFrame(files[1:], schema).write.parquet(os.path.join(landing, "b"))
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)
    rows = wbstream.ingest_stream(src, os.path.join(scratch, "out"))
    assert rows.count() == 12
    assert rows.select("path", "row").distinct().count() == 12


def test_table_of_several_files_is_streamed_and_resumed(spark, scratch, monkeypatch):
    table = os.path.join(scratch, "data", "sell_through_raw.parquet")
    sheet(spark).repartition(3).write.parquet(table)
    folder = os.path.join(scratch, "data")
    first = stream.run_stream_clean_sell_through(spark, folder).count()
    monkeypatch.chdir(scratch)
    assert first == clean_sell_through(sheet(spark)).count()
    assert stream.run_stream_clean_sell_through(spark, "file://" + folder).count() == first


def test_quality_lines_cover_the_rows_they_count(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    seen = 0
    for step in range(2):
        sheet(spark).coalesce(1).write.parquet(os.path.join(landing, f"part{step}"))
        seen += sheet(spark).count()
        lines = {r[0]: r[1] for r in stream.stream_quality_summary(source(spark, landing), out, SETTINGS).collect()}
        assert lines["Duplicate rows removed"] == str(seen - clean_sell_through(sheet(spark)).count())


def test_negative_zero_is_no_new_row(spark, scratch):
    """A return of nothing may be written as -0; the rows are made up for the test."""
    rows = [("2024-01-07", "W", "A", "s", units, sales) for units, sales in (("0", "5"), ("-0", "5"), ("3", "0"), ("3", "-0.0"))]
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame(rows, sheet(spark).schema).write.parquet(os.path.join(landing, "part"))
    batch = clean_sell_through(spark.read.parquet(os.path.join(landing, "part")))
    assert batch.count() == 2
    assert stream.stream_clean_rows(source(spark, landing), f"{scratch}/clean", SETTINGS).count() == 2
    totals = stream.stream_weekly_totals(source(spark, landing), f"{scratch}/totals", SETTINGS).collect()
    assert [(r["Units"], r["Sales"]) for r in totals] == [(3.0, 5.0)]
    table = stream.stream_analytical_table(source(spark, landing), f"{scratch}/table", SETTINGS).collect()
    assert [(r["TTM_Units"], r["TTM_Sales"]) for r in table] == [(3.0, 5.0)]
    lines = {r[0]: r[1] for r in stream.stream_quality_summary(source(spark, landing), f"{scratch}/quality", SETTINGS).collect()}
    assert (lines["Duplicate rows removed"], lines["Overall Units (included)"]) == ("2", "3")
