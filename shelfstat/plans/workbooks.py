"""Jobs over exported workbook files (one row per file: path, bytes)."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.config import ReportSettings
from shelfstat.operators import periods, quality, versions
from shelfstat.operators.clean import drop_exact_duplicates, observed_weeks, parse_sales_rows
from shelfstat.plans import reports
from shelfstat.session import job_dir, stage
from shelfstat.sources import workbooks as wb
from shelfstat.sources.published import publish
from shelfstat.sources.tables import read_table

log = logging.getLogger(__name__)
WORKBOOK_TABLE = "workbooks"
ERRORS_TABLE = "File_Errors"
ROWS_TABLE = "Sheet_Rows"
CURRENT_TABLE = "Current_Sales"
LOG_TABLE = "Load_Log"
DEFAULT = ReportSettings()


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WORKBOOK_TABLE).select("path", "content")


def record_errors(decoded: DataFrame, out_dir: str) -> DataFrame:
    """Write one error per file lacking the sheet (or unreadable) and log how many."""
    path = os.path.join(out_dir, ERRORS_TABLE)
    reports.write_table(wb.file_errors(decoded), path, [F.col("path")])
    errors = decoded.sparkSession.read.parquet(path)
    if count := errors.count():
        log.warning("%s workbook files gave no rows; see %s", count, path)
    return errors


def ingest_workbooks(files: DataFrame, out_dir: str, sheet: str = wb.DEFAULT_SHEET) -> DataFrame:
    """Decode every file once; write its sheet rows and the file errors."""
    decoded = stage(wb.decode_workbooks(files, sheet), "decoded")
    record_errors(decoded, out_dir)
    rows_path = os.path.join(out_dir, ROWS_TABLE)
    reports.write_table(wb.sheet_rows(decoded), rows_path, [F.col("path"), F.col("row")])
    return files.sparkSession.read.parquet(rows_path)


def workbook_sales(files: DataFrame, out_dir: str, sheet: str = wb.DEFAULT_SHEET) -> DataFrame:
    """All files' sheet rows as one raw sales feed (year typed as integer)."""
    return wb.sales_rows(ingest_workbooks(files, out_dir, sheet))


def newest_file(files: DataFrame, errors: DataFrame) -> str | None:
    """The path of the file that landed last among those that could be read."""
    good = files.join(errors, "path", "left_anti")
    return good.agg(F.max(F.struct(*versions.LANDED))["path"]).first()[0]


def revised_report(files: DataFrame, place: str) -> DataFrame:
    """Publish the business report without the newest file, then with it; returns both figures of each product line.

    ``files`` has ``path, modified_at, content``. Readers of ``place`` see the
    first set of tables until the second is complete.
    """
    spark = files.sparkSession
    published: list[DataFrame] = []

    def before(folder: str) -> DataFrame:
        rows = ingest_workbooks(files, folder)
        errors = spark.read.parquet(os.path.join(folder, ERRORS_TABLE))
        earlier = rows.where(~F.col("path").eqNullSafe(F.lit(newest_file(files, errors))))
        published.append(reports.analytical_report(wb.sales_rows(earlier), folder))
        return rows

    rows = publish(spark, place, before)
    published.append(publish(spark, place, lambda folder: reports.analytical_report(wb.sales_rows(rows), folder)))
    figures = ("LY_Sales", "TTM_Sales", "Sales_Growth")
    old, new = published
    both = old.select("franchise", *[F.col(name).alias(f"Old_{name}") for name in figures]).join(new.select("franchise", *figures), "franchise", "full")
    return both.select("franchise", *[side + name for name in figures for side in ("Old_", "")])


def folder_sales(files: DataFrame, folder: str, sheet: str = wb.DEFAULT_SHEET) -> DataFrame:
    """Cleaned rows of workbooks with any columns and no year of their own; the file errors go to ``folder``.

    ``other`` maps the names of all columns beyond the sales ones to their
    texts. Rows that are equal in every column, ``other`` included, are kept
    once across all files. Maps have no order, so rows are compared by their
    sorted entries.
    """
    cols = DEFAULT.columns
    decoded = stage(wb.decode_workbooks(files, sheet, (cols.source_week, cols.franchise, cols.units, cols.sales), rest="other"), "decoded")
    record_errors(decoded, folder)
    further = F.map_filter("other", lambda name, _: ~name.isin(cols.label_week, cols.year))
    entries = F.array_sort(F.map_entries(further))
    rows = decoded.where(F.col("kind") == wb.KIND_ROW).select(cols.source_week, cols.franchise, cols.units, cols.sales, entries.alias("other"))
    clean = periods.ensure_year(drop_exact_duplicates(parse_sales_rows(rows, cols)), DEFAULT)
    return clean.select(cols.week, cols.year, cols.franchise, cols.units, cols.sales, F.map_from_entries("other").alias("other"))


def folder_report(files: DataFrame, folder: str, fmt: str = "parquet") -> DataFrame:
    """Write the business report over workbooks with any columns in the format asked for; returns the cleaned rows."""
    rows = stage(folder_sales(files, folder), "folder-sales")
    cols = DEFAULT.columns
    # The report removes copies again, so each row keeps what told it from the others.
    entries = F.array_sort(F.map_entries("other")).alias("other")
    feed = rows.select(F.col(cols.week).alias(cols.source_week), cols.year, cols.franchise, cols.units, cols.sales, entries)
    reports.analytical_report(feed, folder, fmt=fmt)
    return rows


def _published(spark: SparkSession, data_dir: str, job: str, write) -> DataFrame:
    """Run ``write(files, folder)`` over the folder's workbooks and publish what it wrote."""
    files = read_table(spark, data_dir, WORKBOOK_TABLE)
    return publish(spark, job_dir(spark, job, data_dir), lambda folder: write(files, folder))


def run_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows of every workbook file as text, one row per sheet row."""
    return _published(spark, data_dir, "workbook_ingest", ingest_workbooks)


def run_workbook_missing_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose workbook has no sheet of the wanted name, with their sheets."""
    names = wb.workbook_sheets(workbook_files(spark, data_dir))
    return names.where(F.col("sheets").isNotNull() & ~F.array_contains("sheets", wb.DEFAULT_SHEET)).select("path", "sheets")


def run_workbook_analytical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook files to the four business-report tables; returns the
    year-over-year table."""
    return _published(
        spark, data_dir, "workbook_analytical_report", lambda files, out: reports.analytical_report(workbook_sales(files, out), out)
    )


def _labelled(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = parse_sales_rows(sales, DEFAULT.columns)
    labelled = periods.label_periods(drop_exact_duplicates(parsed), DEFAULT, weeks_from=observed_weeks(sales, DEFAULT.columns))
    return parsed, labelled


def run_workbook_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine data-quality lines over all workbook rows together."""
    parsed, labelled = _labelled(_published(spark, data_dir, "workbook_quality", workbook_sales))
    return quality.quality_summary(quality.quality_grain(labelled, DEFAULT), parsed, DEFAULT)


def run_workbook_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the key columns over all workbook rows."""
    _, labelled = _labelled(_published(spark, data_dir, "workbook_quality", workbook_sales))
    return quality.null_profile(quality.quality_grain(labelled, DEFAULT), DEFAULT)


def run_workbook_sales_qa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook files to the eleven QA tables; returns the data-quality lines."""
    return _published(
        spark, data_dir, "workbook_sales_qa_report", lambda files, out: reports.sales_qa_report(workbook_sales(files, out), out)
    )


def run_workbook_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook files to the model input and the actuals with fitted
    components of every product line's weekly units."""
    return _published(
        spark, data_dir, "workbook_forecast_report", lambda files, out: reports.forecast_report(workbook_sales(files, out), out)
    )


def run_restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales per week and article when later workbooks restate earlier ones; published as ``Current_Sales``."""

    def write(files: DataFrame, folder: str) -> DataFrame:
        parsed = parse_sales_rows(wb.sales_rows(ingest_workbooks(files, folder), "path"), DEFAULT.columns)
        path = os.path.join(folder, CURRENT_TABLE)
        reports.write_table(versions.restated_sales(parsed, files), path)
        return spark.read.parquet(path)

    return _published(spark, data_dir, "restated_sales", write)


def run_workbook_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each workbook file added, repeated, and held that could not be read; published as ``Load_Log``."""

    def write(files: DataFrame, folder: str) -> DataFrame:
        parsed = parse_sales_rows(wb.sales_rows(ingest_workbooks(files, folder), "path"), DEFAULT.columns)
        path = os.path.join(folder, LOG_TABLE)
        reports.write_table(versions.load_log(parsed, files, spark.read.parquet(os.path.join(folder, ERRORS_TABLE))), path)
        return spark.read.parquet(path)

    return _published(spark, data_dir, "workbook_load_log", write)


def run_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product line's yearly figures before and after the newest workbook, as published."""
    return revised_report(read_table(spark, data_dir, WORKBOOK_TABLE), job_dir(spark, "report_revisions", data_dir))


def run_workbook_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of all workbooks whatever their columns; the business report is published as JSON."""
    return _published(spark, data_dir, "workbook_folder_report", lambda files, folder: folder_report(files, folder, fmt="json"))
