"""Removing later copies of repeated runs of lines.

Every text is a sequence of lines. A suffix array of all these sequences is
built by prefix doubling: the suffixes are first ranked by one line, then by
two, four and so on, each time from the ranks of their two halves. Suffixes
that share their first lines share a rank, the interval of a common prefix;
those that share it with no other drop out. The rank of any run of lines
follows from two overlapping halves, so equal runs are found by two ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfstat.session import stage
from shelfstat.sources.tables import table_path

#: Words that a run needs to be removed.
MIN_WORDS = 50


def _lines(texts: DataFrame) -> DataFrame:
    """``id, key, line, hash, words`` of every line; lines that are equal have one hash."""
    each = texts.select("id", "key", F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    return each.select("id", "key", "line", F.xxhash64("content").alias("hash"), F.regexp_count("content", F.lit(r"\S+")).alias("words"))


def _ranked(suffixes: DataFrame, halves: list[str]) -> DataFrame:
    """``id, key, line, rank`` of the suffixes that share ``halves`` with another, ranked in the order of these."""
    place = F.struct("id", "key", "line")
    groups = suffixes.groupBy(*halves).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    in_order = groups.select(*halves).repartitionByRange(*halves).sortWithinPartitions(*halves)
    ranks = stage(in_order.withColumn("place", F.monotonically_increasing_id()), "line-ranks")
    return suffixes.join(ranks, halves).select("id", "key", "line", F.col("place").alias("rank"))


def common_prefixes(lines: DataFrame, longest: int) -> DataFrame:
    """``key, line, level, rank``: the rank of each repeated suffix by its first ``2 ** level`` lines."""
    level, width = 0, 1
    ranks = stage(_ranked(lines, ["hash"]), "line-suffixes")
    every = ranks.withColumn("level", F.lit(0))
    while 2 * width <= longest:
        later = ranks.select("key", (F.col("line") - width).alias("line"), F.col("rank").alias("next"))
        ranks = stage(_ranked(ranks.join(later.distinct(), ["key", "line"]), ["rank", "next"]), "line-suffixes")
        level, width = level + 1, 2 * width
        every = every.union(ranks.withColumn("level", F.lit(level)))
    return every.select("key", "line", "level", "rank").distinct()


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``id, key, start, end``: the shortest run of enough words that begins, and that ends, at each line.

    Every line of a longer run is in one of these within it.
    """
    in_text = W.partitionBy("key")
    summed = lines.dropDuplicates(["key", "line"]).withColumn("after", F.sum("words").over(in_text.orderBy("line").rowsBetween(W.unboundedPreceding, 0)))
    summed = summed.withColumn("before", F.col("after") - F.col("words"))
    begun = in_text.orderBy("before").rangeBetween(0, min_words - 1)
    ended = in_text.orderBy("after").rangeBetween(W.unboundedPreceding, -min_words)
    last = summed.withColumn("end", F.max("line").over(begun)).withColumn("reached", F.max("after").over(begun))
    forward = last.where(F.col("reached") - F.col("before") >= min_words).select("id", "key", F.col("line").alias("start"), "end")
    backward = summed.withColumn("start", F.coalesce(F.max("line").over(ended) + 1, F.lit(0))).where(F.col("after") >= min_words)
    return forward.union(backward.select("id", "key", "start", F.col("line").alias("end"))).distinct()


def later_copies(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``key, start, end``: separate stretches of lines in ``texts(id, key, text)`` that repeat earlier ones."""
    lines = stage(_lines(texts), "text-lines")
    runs = stage(_shortest_runs(lines, min_words).withColumn("lines", F.col("end") - F.col("start") + 1), "line-runs")
    longest = runs.agg(F.max("lines")).first()[0] or 1
    prefixes = stage(common_prefixes(lines, longest), "common-prefixes")

    level = F.floor(F.log2("lines") + 1e-9).cast("int")
    halves = runs.withColumn("level", level).withColumn("second", F.col("end") + 1 - F.expr("shiftleft(1, level)"))
    first = prefixes.select("key", F.col("line").alias("start"), "level", F.col("rank").alias("one"))
    second = prefixes.select("key", F.col("line").alias("second"), "level", F.col("rank").alias("two"))
    named = stage(halves.join(first, ["key", "start", "level"]).join(second, ["key", "second", "level"]), "repeated-runs")
    place = F.struct("id", "key", "start")
    origin = named.groupBy("lines", "one", "two").agg(F.min(place).alias("origin"))
    copies = named.join(origin, ["lines", "one", "two"]).where(place != F.col("origin")).select("key", "start", "end")

    in_text = W.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(W.unboundedPreceding, -1))
    parted = copies.withColumn("apart", F.when(F.col("start") <= reached + 1, 0).otherwise(1)).withColumn("stretch", F.sum("apart").over(in_text))
    return parted.groupBy("key", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("stretch")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``id, n_lines, n_removed, text``: every text without lines that repeat an earlier run.

    A line goes if it is in a run of whole lines, of ``min_words`` words or
    more together, that also stands at an earlier place; places are ordered by
    id, then by line. So the first copy of each run stays. Runs do not reach
    over the end of a text.

    A null text has no lines and stays null; an empty one has one empty line.
    Rows that are equal in id and text count as one and are treated alike; rows
    without an id come first. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    gone = later_copies(texts, min_words).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("gone"))
    lines = F.split("text", "\n", -1)
    kept = F.filter("lines", lambda _, place: ~F.exists("gone", lambda run: (run["start"] <= place) & (place <= run["end"])))
    removed = F.aggregate("gone", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"] + 1)
    return texts.join(gone, "key", "left").withColumn("lines", lines).select(
        "id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
    )


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document or passage already holds."""
    found = without_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")))
    return found.withColumnRenamed("id", "doc_id")
