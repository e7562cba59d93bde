"""Workbook files ingested as they land.

Files are de-duplicated by path in the state store, so a file seen again is
not read twice. Each micro-batch of new files is decoded once (persisted for
its two outputs) and written under its batch number; a batch replayed after a
stop overwrites its own folders, so rows are neither lost nor repeated.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfstat.session import job_dir
from shelfstat.sources import workbooks as wb
from shelfstat.streaming.sell_through import parquet_stream, table_stream

log = logging.getLogger(__name__)
WORKBOOK_TABLE = "workbooks"


def file_stream(spark: SparkSession, folder: str, glob: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table of files (path, modified_at, content) read as a stream."""
    return parquet_stream(spark, folder, glob, schema)


def landing_stream(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Workbook files landing in a folder, oldest first (path, content)."""
    return spark.readStream.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")


def ingest_stream(files: DataFrame, out_dir: str, sheet: str = wb.DEFAULT_SHEET) -> DataFrame:
    """Append the sheet rows of every new file; record files lacking the sheet."""
    rows_dir = os.path.join(out_dir, "rows")
    errors_dir = os.path.join(out_dir, "errors")
    new_files = files.select("path", "content").dropDuplicates(["path"])

    def ingest(batch: DataFrame, batch_id: int) -> None:
        decoded = wb.decode_workbooks(batch, sheet).persist()
        try:
            wb.sheet_rows(decoded).write.mode("overwrite").parquet(os.path.join(rows_dir, f"batch={batch_id}"))
            errors = wb.file_errors(decoded)
            errors_path = os.path.join(errors_dir, f"batch={batch_id}")
            errors.write.mode("overwrite").parquet(errors_path)
            if count := errors.count():
                log.warning("%s workbook files gave no rows; see %s", count, errors_path)
        finally:
            decoded.unpersist()

    query = (
        new_files.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark = files.sparkSession
    schema = wb.decoded_schema()
    columns = ["path", "row", *wb.SALES_SHEET_COLUMNS]
    if not os.path.exists(rows_dir) and not _exists(spark, rows_dir):
        return spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name in columns]))
    return spark.read.parquet(rows_dir).select(*columns)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    files = table_stream(spark, data_dir, WORKBOOK_TABLE)
    return ingest_stream(files, job_dir(spark, "stream_workbook_ingest", data_dir))


__all__ = ["file_stream", "ingest_stream", "landing_stream", "run_stream_workbook_ingest"]
