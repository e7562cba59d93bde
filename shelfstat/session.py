"""Where jobs keep their written tables and streaming checkpoints."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Folders of the tables that ``stage`` wrote in this process.
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from the session's ``spark.checkpoint.dir``.

    Without that setting, the SparkContext's checkpoint folder is used; on a
    local master without either, a fresh folder is made and set as the
    context's checkpoint folder. On a cluster the setting is required:
    a folder local to one machine would not survive losing it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfstat-"))
    return spark.sparkContext.getCheckpointDir()


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and from its root, whatever the working directory is."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job over one source, stable across reruns.

    Reruns over the same source find the same folder, so streaming queries
    resume from their checkpoints and report tables are published in one place.
    """
    tag = hashlib.sha1(qualified(spark, source).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "shelfstat", job, tag)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts the lineage of a table that several outputs read: later reads
    prune columns and push filters into the scan, and a lost executor costs
    a re-read of files, not a recomputation of the shuffles above them.
    Each call writes a new folder, so concurrent runs never collide.

    Spark removes the shuffle files of earlier steps when the driver's JVM
    finds that nothing refers to them any more. A driver with memory to spare
    may not look for half an hour, so a job of many steps would fill the
    executors' disks; it is asked to look after every step.
    """
    path = os.path.join(shared_dir(df.sparkSession), "shelfstat", "staged", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    table = df.sparkSession.read.parquet(path)
    _STAGED[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove the files of a table that ``stage`` returned, once everything made from it is written.

    Any other table is left alone.
    """
    path = _STAGED.pop(table, None)
    if path:
        context = table.sparkSession.sparkContext
        place = context._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)
