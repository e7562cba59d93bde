"""Removing every long byte string that occurs more than once in a corpus.

A string of ``length`` bytes is repeated if it also starts anywhere else. Each
such string holds an anchor, the place of the lowest hash in it, which its
copies share; so only places around equal anchors can repeat. Around anchors
whose surroundings are equal as a whole, everything repeats. What is left are
the places where a copied passage begins or ends. There, suffix arrays over the
few bytes that differ, with the long middle that all copies share as a single
letter, tell exactly which strings have a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.shingles import mixed, powers
from shelfstat.llm.suffix_array import suffix_array
from shelfstat.session import stage
from shelfstat.sources.tables import table_path

LENGTH = 200
#: Bytes that are hashed at an anchor, and strings that are decided on together.
GRAM, BLOCK = 64, 16
#: Letters in one suffix array; a shared middle with more strings around it is counted instead.
MOST_LETTERS = 1 << 16
_MOST_STRINGS = MOST_LETTERS // (2 * BLOCK)
_BASE = 0x9E3779B97F4A7C15 | 1
_PLACE = np.uint64(0xFFFFFFFF)


class SubstringHashes:
    """Hashes of any parts of one text; equal parts hash alike wherever they stand."""

    down = up = np.empty(0, np.uint64)

    def __init__(self, data: bytes) -> None:
        if len(data) >= len(self.up):
            size = max(2 * len(data), 1 << 16)
            SubstringHashes.up, SubstringHashes.down = powers(_BASE, size), powers(pow(_BASE, -1, 2**64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def anchored_runs(data: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: first and last start, anchor, and the two hashes.

    The first hash is of the ``gram`` bytes at the anchor, the second of all
    bytes of the run's strings together with the place of the anchor in them.
    """
    strings = len(data) - length + 1
    if strings <= 0:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    hashes = SubstringHashes(data)
    places = np.arange(len(data) - gram + 1)
    grams = hashes(places, places + gram)
    lowest, width, wanted = (grams & ~_PLACE) | places.astype(np.uint64), 1, length - gram + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    anchors = (lowest & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    last = np.append(first[1:] - 1, strings - 1)
    at = anchors[first]
    return first, last, at, grams[at], mixed(hashes(first, last + length) + (at - first).astype(np.uint64))


def edge_blocks(data: bytes, first: int, last: int, anchor: int, hashes: SubstringHashes, length: int = LENGTH) -> Iterator[tuple[int, int, bytes, bytes]]:
    """A run's starts in blocks at fixed distances from the anchor: the shared middle's start and hash, and the bytes around it."""
    for number in range((anchor - last) // BLOCK, (anchor - first) // BLOCK + 1):
        start = anchor - number * BLOCK
        end = start + length - BLOCK + 1
        middle = hashes(np.array([start]), np.array([end]))[0]
        yield start, int(middle.astype(np.int64)), data[max(first, start - BLOCK + 1) : start], data[end : min(last, start) + length]


def repeated_around(strings: list[tuple[int, bytes, bytes]]) -> list[int]:
    """For each ``(middle, bytes before, bytes after)``, bits of the numbers of bytes before with which a string repeats.

    A string is the middle with some of the bytes before it and the rest, up to
    ``BLOCK - 1``, after it. In the suffix array of all strings, one that is
    repeated stands next to a copy.
    """
    letters: list[int] = []
    names: dict[int, int] = {}
    middles = []
    for middle, left, right in strings:
        letters += [byte + 1 for byte in left]
        middles.append(len(letters))
        letters.append(names.setdefault(middle, 257 + len(names)))
        letters += [byte + 1 for byte in right]
        letters.append(0)
    order = suffix_array(letters)
    shared = bytearray(len(letters) + 1)
    previous, before = -1, None
    for start in order:
        string = letters[start : start + BLOCK]
        if string == before:
            shared[start] = shared[previous] = 1
        previous, before = start, string
    found = []
    for (_, left, right), middle in zip(strings, middles):
        counts = range(max(0, BLOCK - 1 - len(right)), min(len(left), BLOCK - 1) + 1)
        found.append(sum(1 << count for count in counts if shared[middle - count]))
    return found


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", F.xxhash64("id", "text"))


def _runs(texts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, keys, held = [], [], 0
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                runs = anchored_runs(text.as_py(), length)
                parts.append(runs)
                keys.append(np.full(len(runs[0]), key))
                held += len(runs[0])
                if held > 50_000:
                    yield _run_rows(keys, parts)
                    parts, keys, held = [], [], 0
            if parts:
                yield _run_rows(keys, parts)

    return texts.select("key", "text").mapInArrow(find, "key long, first int, last int, anchor int, gram long, whole long")


def _run_rows(keys: list[np.ndarray], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    first, last, anchor, gram, whole = (np.concatenate(column) for column in zip(*parts))
    places = [pa.array(x.astype(np.int32)) for x in (first, last, anchor)]
    hashes = [pa.array(x.view(np.int64)) for x in (gram, whole)]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), *places, *hashes], names=["key", "first", "last", "anchor", "gram", "whole"])


def _edges(texts: DataFrame, open_runs: DataFrame, length: int) -> DataFrame:
    """The blocks of the runs still to be decided: ``key, start, middle, left, right``."""
    wanted = open_runs.groupBy("key").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "start", "middle", "left", "right"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        for batch in batches:
            for key, text, runs in zip(batch["key"].to_pylist(), batch["text"], batch["runs"]):
                data = text.as_py()
                hashes = SubstringHashes(data)
                rows = [(key, *block) for run in runs.as_py() for block in edge_blocks(data, run["first"], run["last"], run["anchor"], hashes, length)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return texts.dropDuplicates(["key"]).join(wanted, "key").select("key", "text", "runs").mapInArrow(cut, "key long, start int, middle long, left binary, right binary")


def _decided(strings: DataFrame) -> DataFrame:
    """``middle, left, right, repeats`` for distinct strings around shared middles."""
    sizes = strings.groupBy("middle").agg(F.count("*").alias("strings")).where("strings > 1")
    shared = stage(strings.join(sizes, "middle"), "shared-middles")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, bytes, bytes]] = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("middle", "left", "right"))):
                if len(waiting) >= _MOST_STRINGS and row[0] != waiting[-1][0]:
                    yield _masks(waiting)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield _masks(waiting)

    few = shared.where(F.col("strings") <= _MOST_STRINGS).select("middle", "left", "right").repartition("middle").sortWithinPartitions("middle")
    sorted_out = few.mapInArrow(decide, "middle long, left binary, right binary, repeats int")

    # One middle with very many strings around it would fill a single task: there, each string is counted by its hash.
    before = F.sequence(F.greatest(F.lit(0), BLOCK - 1 - F.length("right")), F.least(F.length("left"), F.lit(BLOCK - 1)))
    many = shared.where(F.col("strings") > _MOST_STRINGS).withColumn("before", F.explode(before))
    string = F.struct("middle", "before", F.expr("right(hex(left), 2 * before)").alias("l"), F.expr(f"left(hex(right), 2 * ({BLOCK - 1} - before))").alias("r"))
    keyed = many.withColumn("string", string)
    again = keyed.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    counted = keyed.join(again, "string").groupBy("middle", "left", "right").agg(F.sum(F.expr("shiftleft(1, before)")).cast("int").alias("repeats"))
    return sorted_out.union(counted)


def _masks(strings: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    middles, lefts, rights = zip(*strings)
    columns = [pa.array(middles, pa.int64()), pa.array(lefts, pa.binary()), pa.array(rights, pa.binary()), pa.array(repeated_around(strings), pa.int32())]
    return pa.RecordBatch.from_arrays(columns, names=["middle", "left", "right", "repeats"])


def repeated_starts(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key, first, last``: runs of starts of repeated strings in ``texts(key, text)``."""
    runs = _runs(texts, length)
    grams = runs.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1").select("gram")
    near = stage(runs.join(grams, "gram"), "repeated-anchors")
    wholes = near.groupBy("gram", "whole").agg(F.count("*").alias("times"), F.min(F.struct("key", "first", "last", "anchor")).alias("one"))
    wholes = stage(wholes, "anchor-surroundings")
    certain = near.join(wholes.where("times > 1").select("gram", "whole"), ["gram", "whole"]).select("key", "first", "last")

    mixed_grams = wholes.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
    edges = stage(_edges(texts, wholes.join(mixed_grams, "gram").select("one.*"), length), "copy-edges")
    strings = stage(edges.groupBy("middle", "left", "right").agg(F.count("*").alias("places")), "distinct-edges")
    fewest, most = F.greatest(F.lit(0), BLOCK - 1 - F.length("right")), F.least(F.length("left"), F.lit(BLOCK - 1))
    every = F.expr("shiftleft(2, most) - shiftleft(1, fewest)").alias("repeats")
    equal = strings.where("places > 1").withColumn("fewest", fewest).withColumn("most", most).where("fewest <= most")
    decided = _decided(strings.drop("places")).where("repeats > 0").union(equal.select("middle", "left", "right", every))
    starts = edges.join(decided, ["middle", "left", "right"]).withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(BLOCK - 1))))
    found = starts.where(F.expr("getbit(repeats, before) = 1")).withColumn("first", F.col("start") - F.col("before"))
    return certain.union(found.select("key", "first", F.col("first").alias("last")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``id, n_bytes, removed, kept``: every text without the bytes that repeated strings cover.

    ``removed`` lists the removed stretches as pairs of start and end, ``kept``
    the remaining bytes. All copies of a repeated string go, also those in one
    text and those that overlap; strings never reach over the end of a text. A
    null or empty text keeps nothing. Repeated rows are copies of each other.
    An empty table gives an empty result.
    """
    texts = _keyed(docs, id_col, text_col)
    starts = repeated_starts(texts, length).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    id_type = texts.schema["id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"]):
                flat = np.zeros(len(text) + 1, np.int64)
                if runs.is_valid:
                    first, last = (runs.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(flat, first, 1)
                    np.add.at(flat, last + length, -1)
                covered = np.cumsum(flat)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([0], covered, [0]))))
                sizes.append(len(text))
                spans.append(edges.reshape(-1, 2).tolist())
                kept.append(np.frombuffer(text, np.uint8)[~covered].tobytes())
            columns = [pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], names=["id", "n_bytes", "removed", "kept"])

    joined = texts.join(starts, "key", "left").select("id", "text", "runs")
    return joined.mapInArrow(remove, f"id {id_type}, n_bytes long, removed array<array<long>>, kept binary")


def run_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the 200-byte strings that occur more than once."""
    found = without_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
