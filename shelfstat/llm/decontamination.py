"""Benchmark decontamination by Wu-Manber search over word sequences.

Every run of ten consecutive words of a benchmark item is a pattern. The
search looks at pairs of document words: a shift table says how far the search
may jump when a pair ends no pattern, a bucket per pair lists the patterns that
end in it, and a direct comparison confirms each occurrence.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.sources.tables import table_path

WINDOW = 10
#: Benchmark words whose patterns are held in one task at a time.
BLOCK_WORDS = 200_000
_KEPT = (string.ascii_lowercase + string.digits).encode()
#: Lower-cases A-Z; every other ASCII character but letters and digits parts words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or c in _KEPT else 32 for c in range(256)
)
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class PatternTable:
    """Shift table and suffix buckets for patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int) -> None:
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[tuple[bytes, ...], set[str]]]] = defaultdict(list)
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                pair = words[end - self.block : end]
                self.shift[pair] = min(self.shift.get(pair, self.jump), length - end)
            self.buckets[words[-self.block :]].append((words, items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The start of every occurrence, with the items that hold its pattern."""
        end, size, block, length = self.length, len(words), self.block, self.length
        shift, jump = self.shift, self.jump
        while end <= size:
            pair = tuple(words[end - block : end])
            step = shift.get(pair, jump)
            if step:
                end += step
                continue
            found = tuple(words[end - length : end])
            for pattern, items in self.buckets[pair]:
                if pattern == found:
                    yield end - length, items
            end += 1


def pattern_tables(pieces: Iterable[tuple[str, list[str]]], window: int = WINDOW) -> list[PatternTable]:
    """One table per pattern length; an item of fewer than ``window`` words is one pattern."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in pieces:
        words = tuple(w.encode() for w in text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1):
            by_length[length][words[start : start + length]].add(item)
    return [PatternTable(patterns, length) for length, patterns in sorted(by_length.items())]


def hits(words: list[bytes], tables: list[PatternTable]) -> tuple[list[int], set[str]]:
    """Covered words as sorted disjoint ``[start, end, start, end, ...]``, and the items found."""
    spans, items = [], set()
    for table in tables:
        for start, names in table.occurrences(words):
            spans.append((start, start + table.length))
            items |= names
    return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[int]:
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def benchmark_blocks(
    benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> Iterator[list[tuple[str, list[str]]]]:
    """The benchmark's words in blocks of about ``block_words``, one at a time.

    Long items are cut into overlapping pieces that keep every window whole,
    so a block stays small however long an item or the benchmark is. Items
    without an id count as one item with an empty id.
    """
    fold = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    step = max(1, block_words // 10)
    words = benchmark.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.filter(F.split(fold, _SEPARATORS), lambda w: w != "").alias("words")
    ).where("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - window), F.lit(step))
    pieces = words.withColumn("start", F.explode(starts)).select(
        "item", F.slice("words", F.col("start") + 1, F.lit(step + window - 1)).alias("words")
    )
    total = pieces.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-total // block_words)
    for block in range(blocks):
        mine = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        yield [(r["item"], r["words"]) for r in mine.collect()]


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Where benchmark passages occur: ``id, n_words, spans, items`` for every row of ``docs``.

    ``spans`` lists starts and ends of covered words, ``items`` the ids of the
    benchmark items found. Null, empty and wordless texts have no hits, as have
    all texts if the benchmark is empty; repeated rows of either table change
    nothing else. The benchmark is sent to the tasks in blocks of bounded size;
    the documents pass all blocks in one stage and are never shuffled.
    """
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("array()").cast("array<int>").alias("spans"),
        F.expr("array()").cast("array<string>").alias("items"),
    )
    schema = found.schema
    blocks = benchmark_blocks(benchmark, window=window, block_words=block_words)
    for block in chain([next(blocks, [])], blocks):  # an empty benchmark still has the words counted
        found = found.mapInArrow(_searcher(docs.sparkSession.sparkContext.broadcast(block), window), schema)
    return found.drop("text")


def _searcher(block, window: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pattern_tables(block.value, window)
        for batch in batches:
            counts, spans, items = [], [], []
            for text, old, names in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), batch["items"].to_pylist()):
                words = words_of(text)
                new, more = hits(words, tables)
                counts.append(len(words))
                spans.append(merged(list(zip(old[::2], old[1::2])) + list(zip(new[::2], new[1::2]))) if old else new)
                items.append(sorted(more.union(names)))
            columns = [batch["id"], batch["text"], pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "n_words", "spans", "items"])

    return search


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Per document: words, words inside benchmark passages, items found and their digest."""
    ends = F.transform("spans", lambda word, place: F.when(place % 2 == 0, -word).otherwise(word).cast("long"))
    return benchmark_hits(docs, benchmark, **options).select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.aggregate(ends, F.lit(0).cast("long"), lambda total, end: total + end).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark passage occurs, with all their columns.

    Null, empty and wordless texts stay, as does everything if the benchmark
    is empty; repeated rows are judged alike.
    """
    for block in benchmark_blocks(benchmark, window=window, block_words=block_words):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        docs = docs.where(_free_of(shared, window)(F.col(text_col).cast("binary")))
    return docs


def _free_of(block, window: int):
    @F.arrow_udf("boolean")
    def free(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = pattern_tables(block.value, window)
        for texts in batches:
            yield pa.array([not hits(words_of(text.as_py()), tables)[0] for text in texts], pa.bool_())

    return free


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how much of them, and of which items."""
    return contamination_report(
        spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark"))
    )
