"""Sets of tables that replace one another under a stable name.

Every run of a job writes its tables to a folder of its own. Once all of them
are there, the run is published: an empty file whose name holds the run's name
appears in the ``published`` folder, which is a single step on every file
system. Readers follow the newest of these names, so they see all tables of
one run, whatever happens to a later run before it is done. Nothing that an
earlier run wrote is changed or removed; how long old runs are kept is for the
owner of the folder to decide.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def _names(spark: SparkSession, place: str) -> list[str]:
    """Names of the published runs under ``place``, oldest first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{place}/published")
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in store.listStatus(folder)) if store.exists(folder) else []


def publish(spark: SparkSession, place: str, write: Callable[[str], Result]) -> Result:
    """Let ``write`` fill a new folder with tables, then make them the current ones of ``place``.

    If ``write`` fails or is stopped, the tables of the run before stay current.
    """
    run = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    result = write(f"{place}/runs/{run}")
    published = _names(spark, place)
    number = int(published[-1].split(".")[0]) + 1 if published else 1
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{place}/published/{number:09d}.{run}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, False).close()
    return result


def current_run(spark: SparkSession, place: str) -> str | None:
    """The folder that holds the current tables of ``place``, or None before the first run is published."""
    published = _names(spark, place)
    return f"{place}/runs/{published[-1].split('.', 1)[1]}" if published else None


def read_published(spark: SparkSession, place: str, *tables: str, fmt: str = "parquet") -> list[DataFrame]:
    """The current ``tables`` of ``place``, all from one run."""
    folder = current_run(spark, place)
    if folder is None:
        raise FileNotFoundError(f"no tables are published under {place}")
    return [spark.read.format(fmt).load(f"{folder}/{table}") for table in tables]
