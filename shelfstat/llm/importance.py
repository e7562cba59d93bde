"""Choosing documents that look like a target: importance resampling over hashed word runs.

Every run of up to a few words is a feature, and its checksum names one of a
fixed number of buckets. A bucket that is commoner in the target than in the
corpus gains, one that is rarer loses; a document weighs the mean gain of its
features. Noise of a fixed shape, drawn from the document's id, is added to
each weight, and the highest sums are a sample without replacement whose odds
follow the weights.

Words are cut, numbered and counted by Arrow's kernels for a slice of texts at
once; the checksum of a run is worked out once for each distinct run.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfstat.session import stage
from shelfstat.sources.tables import table_path

BUCKETS = 10_000
#: Words in the longest run that is a feature.
LONGEST_RUN = 1
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Documents drawn, in percent of those with enough words.
PERCENT = 10
SEED = 2024
#: Letters of ASCII, digits and all other characters make words; the rest parts them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text whose words are held at a time; a longer text is taken alone.
SLICE_BYTES = 8 << 20


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in consecutive parts of about ``SLICE_BYTES``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def word_runs(texts: pa.Array, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text, and every run of up to ``longest`` words as (place of its text, bucket)."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=BETWEEN_WORDS)
    words, owners = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(words, pa.scalar("", words.type))
    encoded = words.filter(real).dictionary_encode()
    owners = owners.filter(real).to_numpy()
    indices = encoded.indices.to_numpy().astype(np.int64)
    names = [word.encode() for word in encoded.dictionary.to_pylist()]

    checks = [zlib.crc32(name) for name in names]
    runs, places, found = indices, [owners], [_take(checks, indices, buckets)]
    for more in range(1, min(longest, len(indices))):
        # A run one word longer: the number of the run before it, and the word that follows.
        pairs, runs = np.unique(runs[:-1] * len(names) + indices[more:], return_inverse=True)
        checks = [zlib.crc32(b" " + names[pair % len(names)], checks[pair // len(names)]) for pair in pairs.tolist()]
        whole = owners[:-more] == owners[more:]
        places.append(owners[:-more][whole])
        found.append(_take(checks, runs, buckets)[whole])
    return np.bincount(owners, minlength=len(texts)), np.concatenate(places), np.concatenate(found)


def _take(checks: list[int], indices: np.ndarray, buckets: int) -> np.ndarray:
    return (np.array(checks, np.int64) % buckets)[indices]


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts(text)`` fall into each bucket; only these sums reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch["text"]):
                total += np.bincount(word_runs(part, longest, buckets)[2], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "features"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        counts[row["bucket"]] = row["features"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    buckets = len(corpus)
    all_corpus, all_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def importance_weights(
    docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = LONGEST_RUN
) -> DataFrame:
    """``id, n_words, n_features, weight`` of every row; a text without words weighs 0."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for part in slices(batch["text"]):
                words, places, found = word_runs(part, longest, len(gains))
                features = np.bincount(places, minlength=len(part))
                # The sums are whole numbers far below 2**53, which doubles hold exactly.
                total = np.bincount(places, weights=gains[found], minlength=len(part)).astype(np.int64)
                columns.append((words, features, total // np.maximum(features, 1)))
            sides = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*columns)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch["id"], *sides], names=["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")


def resampled(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
    percent: int = PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Every row of ``docs`` with its weight and score, and its rank if it is drawn.

    Returns ``id, n_words, n_features, weight, score, rank``; ``target`` has
    texts under the same name. Of the rows with ``least_words`` words,
    ``percent`` percent are drawn, highest score first, ties by smaller id.

    Null, empty and wordless texts have no features and weigh 0. Repeated rows
    count and are drawn one by one; rows without an id share one noise value.
    With an empty target, rare buckets gain most. An empty table gives an empty
    result. Scores are whole numbers within some ten thousands, so the table of
    how many rows have a higher score stays small however many rows there are.
    """
    texts = lambda table: table.select(F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts(docs), longest, buckets), bucket_counts(texts(target), longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn_at = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(drawn_at)))
    weighed = importance_weights(docs, gains, id_col, text_col, longest).withColumn("score", F.col("weight") + noise)
    rows = stage(weighed.withColumn("enough", F.col("n_words") >= least_words), "importance-weights")

    by_score = rows.where("enough").groupBy("score", "enough").agg(F.count("*").alias("rows"))
    higher = F.coalesce(F.sum("rows").over(W.orderBy(F.desc("score")).rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    above = by_score.select("score", "enough", higher.alias("higher"))
    wanted = rows.where("enough").agg(F.floor(F.count("*") * percent / 100)).first()[0]
    place = F.col("higher") + F.row_number().over(W.partitionBy("score", "enough").orderBy("id"))
    ranked = rows.join(F.broadcast(above), ["score", "enough"], "left").withColumn("rank", place)
    return ranked.select("id", "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))


def run_target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of all documents whose words are most like the benchmark's, drawn at random by that likeness."""
    read = lambda name: spark.read.parquet(table_path(data_dir, name))
    found = resampled(read("documents"), read("benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank", "n_words")
