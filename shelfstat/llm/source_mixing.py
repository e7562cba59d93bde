"""Mixing document sources to target weights by Sainte-Laguë apportionment.

Every source gets a target number of words from its weight. The targets are
turned into whole blocks of equal size by the highest quotients
``target / (2k - 1)``, the quota of each source. A source's documents are put
in a seeded order, cut into blocks, and as many blocks as the quota says are
taken from the start; a quota beyond the source's size starts over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfstat.session import stage
from shelfstat.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
#: Slices of a source's seeded order whose sizes are summed on their own.
SLICES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target words of every source in ``sizes(source, source_size)``.

    Weights go round over the sources by code point, null last. The targets
    share ``share`` times all words; one above ``most`` times its source's
    size stops there and the others share the rest by weight. Sorted by the
    level at which each source is full, the final level follows from running
    sums. The windows run over one row per source.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    by_level = W.orderBy("full_at", "place")
    weighted = sizes.withColumn("place", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    )
    levels = (
        weighted.withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(W.partitionBy()) * F.lit(float(share)))
        .withColumn("full_before", F.sum("cap").over(by_level) - F.col("cap"))
        .withColumn("weight_left", F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("full_before")) / F.col("weight_left"))
    )
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(W.partitionBy())
    target = F.least("cap", F.coalesce(reached["level"] * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", "place", target.alias("target"))


def block_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``quota``, each source's whole number of blocks, by the highest quotients.

    With ``n`` blocks and ``s`` sources, the divisors ``total / (n - s/2)`` and
    ``total / (n + s/2)`` enclose the final one, so at most ``2 s`` seats are
    left to rank; the blocks themselves are never listed.
    """
    everything = W.partitionBy()
    total, sources = F.sum("target").over(everything), F.count("*").over(everything)
    blocks = F.round(F.col("total") / block_words)
    seats = lambda n: F.greatest(F.floor(F.col("target") * n / F.col("total") + 0.5), F.lit(0))
    bounds = (
        targets.withColumn("total", total)
        .withColumn("half", sources / 2)
        .withColumn("blocks", blocks)
        .withColumn("sure", F.when(F.col("total") > 0, seats(F.col("blocks") - F.col("half"))).otherwise(0).cast("long"))
        .withColumn("most", F.when(F.col("total") > 0, seats(F.col("blocks") + F.col("half"))).otherwise(0).cast("long"))
        .withColumn("open", F.col("blocks") - F.sum("sure").over(everything))
    )
    ranked = (
        bounds.where("most > sure")
        .withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))))
        .withColumn("rank", F.row_number().over(W.orderBy(F.desc(F.col("target") / (2 * F.col("seat") - 1)), "place")))
        .where("rank <= open")
        .groupBy("place")
        .agg(F.count("*").alias("won"))
    )
    won = F.coalesce("won", F.lit(0))
    return bounds.join(ranked, "place", "left").select(*targets.columns, (F.col("sure") + won).alias("quota"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
    keep_rows: bool = False,
) -> DataFrame:
    """Words taken of every document: ``doc_id, size, source_size, target, taken, quota``.

    With ``keep_rows``, the struct column ``row`` holds the document's own row,
    whatever its columns are called. A null or empty text has size 0 and is
    taken 0 times; null sources form one source; repeated rows each count; an
    empty table gives an empty result. Reruns give the same result, apart from
    which of several fully equal rows is taken. Words are summed in slices of
    the seeded order first, so a source with a large share of all rows is
    spread over many tasks.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        key.alias("key"),
        F.pmod(key, F.lit(SLICES)).cast("int").alias("slice"),
        *([F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if keep_rows else []),
    )
    slices = stage(rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slice-sizes")
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    quotas = block_quotas(source_targets(sizes, weights, share, most), block_words)
    in_order = W.partitionBy("source").orderBy("slice")
    starts = (
        slices.withColumn("slice_start", F.sum("slice_size").over(in_order) - F.col("slice_size"))
        .alias("s")
        .join(quotas.alias("q"), F.expr("s.source <=> q.source"))
        .select("s.source", "s.slice", "slice_start", "source_size", "target", "quota")
    )
    within = W.partitionBy("source", "slice").orderBy("key", "doc_id", "size")
    placed = (
        rows.withColumn("end", F.sum("size").over(within.rowsBetween(W.unboundedPreceding, 0)))
        .alias("r")
        .join(starts.alias("t"), F.expr("r.source <=> t.source and r.slice = t.slice"))
    )
    quota_words = F.least(F.col("quota") * block_words, F.floor(F.col("source_size") * F.lit(float(most)))).cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(quota_words / F.col("source_size"))).otherwise(0)
    rest = quota_words - passes * F.col("source_size")
    start = F.col("slice_start") + F.col("end") - F.col("size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return placed.select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "quota", *(["row"] if keep_rows else [])
    )


def mixed_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for every time a document is taken.

    The document at the end of a source's quota is cut after the last word
    taken; documents without words are left out. ``n_chars``, if there is such
    a column, follows the cut.
    """
    takes = mix_sources(docs, text_col=text_col, keep_rows=True, **options).where("taken > 0")
    copies = takes.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    text = F.col(f"row.`{text_col}`")
    pieces = F.split(text, f"(?<={SPACE})(?!{SPACE})")
    lead = F.when(text.rlike(f"^{SPACE}"), 1).otherwise(0)
    cut = F.when(words == F.col("size"), text).otherwise(F.array_join(F.slice(pieces, F.lit(1), words + lead), ""))
    made = copies.select(*[F.col(f"row.`{c}`").alias(c) if c != text_col else cut.alias(c) for c in docs.columns])
    return made.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else made


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources weighted 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
