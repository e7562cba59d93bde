"""Sell-through rows as a stream of Parquet files.

State stays in Spark's state store, partitioned by key across executors:

- de-duplication is a streaming ``dropDuplicates`` over a digest of the typed
  row, so a copy arriving in any later batch is dropped, and each distinct row
  is appended once (the file sink's log makes the append exactly-once); its
  state holds one digest per distinct row, whatever its width (use the RocksDB
  state store provider for large state);
- running totals are a streaming aggregation on (week, product line), whose
  state is bounded by weeks x product lines, not by rows;
- periods shift with every new week, so the year-over-year table and the
  quality lines are recomputed from those small running totals after each
  batch and replace the published table (``foreachBatch``). A batch that is
  replayed after a stop rewrites the same table, so nothing is counted twice.

Every query keeps its checkpoint under the job folder; rerunning the job over
the same source resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.config import ReportSettings
from shelfstat.functions.totals import exact_sum
from shelfstat.operators import growth, periods, quality
from shelfstat.operators.clean import parse_sales_rows
from shelfstat.session import job_dir, stage
from shelfstat.sources.tables import table_path

DEFAULT = ReportSettings()
RAW_TABLE = "sell_through_raw"


def parquet_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", schema: T.StructType | None = None, max_files: int | None = None
) -> DataFrame:
    """New Parquet files of ``folder`` (matching ``glob``) as a stream."""
    if schema is None:
        schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def clean_stream(stream: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Typed rows, each distinct row once across all batches and in any order of arrival."""
    return distinct_rows(parse_sales_rows(stream, settings.columns))


def distinct_rows(parsed: DataFrame) -> DataFrame:
    """Drop copies of whole rows; the state keeps a 256-bit digest of each distinct row.

    Adding 0 turns a negative zero into a plain one, which counts as equal.
    """
    fields = [F.col(f"`{f.name}`") + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else F.col(f"`{f.name}`") for f in parsed.schema.fields]
    row = F.to_json(F.struct(*[field.alias(name) for field, name in zip(fields, parsed.columns)]), {"ignoreNullFields": "false"})
    return parsed.withColumn("_row", F.unhex(F.sha2(row, 256))).dropDuplicates(["_row"]).drop("_row")


def weekly_grain_stream(clean: DataFrame, settings: ReportSettings = DEFAULT, by: tuple[str, ...] = ()) -> DataFrame:
    """Running per-(week, line[, year]) counts and exact sums of clean rows, apart for each value of ``by``."""
    cols = settings.columns
    keys = [cols.week, cols.franchise] + ([cols.year] if cols.year in clean.columns else []) + list(by)
    units, sales = F.col(cols.units), F.col(cols.sales)
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(quality.GRAIN_ROWS),
        F.count_if(units.isNull()).alias(quality.NULL_UNITS),
        F.count_if(sales.isNull()).alias(quality.NULL_SALES),
        F.count_if(units < 0).alias(quality.NEG_UNITS),
        F.count_if(sales < 0).alias(quality.NEG_SALES),
        exact_sum(units).alias(cols.units),
        exact_sum(sales).alias(cols.sales),
    )


def _run(writer, checkpoint: str, path: str | None = None) -> None:
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def stream_clean_rows(
    stream: DataFrame, out_dir: str, settings: ReportSettings = DEFAULT
) -> DataFrame:
    """Append every new distinct cleaned row to ``<out_dir>/clean``."""
    path = os.path.join(out_dir, "clean")
    writer = clean_stream(stream, settings).writeStream.format("parquet").outputMode("append")
    _run(writer, os.path.join(out_dir, "_checkpoint_clean"), path)
    return stream.sparkSession.read.parquet(path)


def stream_weekly_totals(
    stream: DataFrame, out_dir: str, settings: ReportSettings = DEFAULT
) -> DataFrame:
    """Running Units and Sales per (week, line), replaced after each batch."""
    cols = settings.columns
    path = os.path.join(out_dir, "weekly_totals")
    clean = clean_stream(stream, settings).where(F.col(cols.week).isNotNull() & F.col(cols.franchise).isNotNull())
    totals = clean.groupBy(cols.week, cols.franchise).agg(
        exact_sum(cols.units).alias("Units"), exact_sum(cols.sales).alias("Sales")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        _overwrite(batch.select(cols.week, cols.franchise, F.col("Units").cast("double"), F.col("Sales").cast("double")), path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    _run(writer, os.path.join(out_dir, "_checkpoint_weekly"))
    return stream.sparkSession.read.parquet(path)


def analytical_from_grain(grain: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """The year-over-year table from running weekly totals."""
    labelled = periods.label_periods(grain, settings)
    return growth.analytical_table(periods.included_rows(labelled, settings), settings)


def stream_analytical_table(
    stream: DataFrame, out_dir: str, settings: ReportSettings = DEFAULT
) -> DataFrame:
    """Keep the year-over-year table current; republished after each batch."""
    path = os.path.join(out_dir, "analytical_table")
    grain = weekly_grain_stream(clean_stream(stream, settings), settings)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _overwrite(analytical_from_grain(batch, settings), path)

    writer = grain.writeStream.outputMode("complete").foreachBatch(publish)
    _run(writer, os.path.join(out_dir, "_checkpoint_analytical"))
    return stream.sparkSession.read.parquet(path)


def quality_from_grain(grain: DataFrame, raw_count: F.Column, settings: ReportSettings = DEFAULT) -> DataFrame:
    labelled = periods.label_periods(grain, settings)
    return quality.quality_summary(labelled, raw_count, settings)


def stream_quality_summary(
    stream: DataFrame, out_dir: str, settings: ReportSettings = DEFAULT
) -> DataFrame:
    """Keep the nine data-quality lines current.

    One query counts the arriving rows, copies included, beside the
    de-duplicated weekly grain, so every published line covers the same rows.
    """
    path = os.path.join(out_dir, "quality_summary")
    parsed = parse_sales_rows(stream, settings.columns)
    both = distinct_rows(parsed).withColumn("arrived", F.lit(False)).union(parsed.withColumn("arrived", F.lit(True)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        grain = stage(batch, "stream-grain")
        arrived = grain.where("arrived").agg(F.sum(quality.GRAIN_ROWS)).first()[0] or 0
        _overwrite(quality_from_grain(grain.where("not arrived").drop("arrived"), F.lit(arrived), settings), path)

    writer = weekly_grain_stream(both, settings, by=("arrived",)).writeStream.outputMode("complete").foreachBatch(publish)
    _run(writer, os.path.join(out_dir, "_checkpoint_quality"))
    return stream.sparkSession.read.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` as a stream, stored as one file or as a folder of part files."""
    path = table_path(data_dir, name)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return parquet_stream(spark, path)
    return parquet_stream(spark, data_dir, f"{name}.parquet")


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, RAW_TABLE)


def run_stream_clean_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_clean_rows(_raw_stream(spark, data_dir), job_dir(spark, "stream_clean_sell_through", data_dir))


def run_stream_weekly_franchise_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_weekly_totals(_raw_stream(spark, data_dir), job_dir(spark, "stream_weekly_franchise_totals", data_dir))


def run_stream_analytical_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_analytical_table(_raw_stream(spark, data_dir), job_dir(spark, "stream_analytical_table", data_dir))


def run_stream_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_quality_summary(_raw_stream(spark, data_dir), job_dir(spark, "stream_quality_summary", data_dir))
