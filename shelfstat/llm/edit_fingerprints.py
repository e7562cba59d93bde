"""Fingerprints of texts that stay alike when a text is edited.

A random walk reads a text from its start: at every step the character under
it and the number of the step decide, by shared random bits, whether it moves
on or stays. Two texts walk in step while they are equal; after an insertion
or a deletion their walks soon fall into step again. Written down step by
step, what the walks saw therefore differs in few places when few edits part
the texts (Chakraborty, Goldenberg and Koucky, "Streaming algorithms for
embedding and computing edit distance", 2016).

A fingerprint keeps what the walk saw at some places. Each slot has its own
random order of all steps and takes the first that the walk reached, so every
slot samples the whole text evenly, however long it is, and texts of about the
same length are sampled at the same places.
"""

from __future__ import annotations

import functools
import hashlib
import operator
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.components import connected_components
from shelfstat.llm.importance import slices
from shelfstat.llm.shingles import mixed
from shelfstat.session import stage

SLOTS = 128
#: Steps after which the shared random bits repeat.
PERIOD = 256
#: Characters walked at a time.
PIECE = 1 << 20
#: Least likeness of two texts that count as copies.
LIKENESS = 0.8
#: Groups of slots by which candidates meet, and slots in each.
BANDS, BAND_SLOTS = 40, 8
_SEED = 0x5EED
_LONGEST_WALK = 1 << 50


def _random(count: int, salt: int) -> np.ndarray:
    return mixed(np.arange(count, dtype=np.uint64) + np.uint64((_SEED + salt) << 32))


@functools.cache
def _walker() -> list[list]:
    """One list for each step of the period: where the walk is after leaving a character of each class, and the step itself."""
    moves = (_random(PERIOD * 256, 1) >> np.uint64(63)).reshape(PERIOD, 256).astype(bool)
    moves[-1] = True
    after: list[list] = [[] for _ in range(PERIOD)]
    leaving = np.zeros(256, np.int64)
    for step in [*range(PERIOD - 1, -1, -1)] * 2:
        leaving = np.where(moves[step], (step + 1) % PERIOD, leaving)
        after[step][:] = [*(after[k] for k in leaving.tolist()), step]
    return after


@functools.cache
def _samples() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each slot the steps that come before all earlier ones in its order; then all of them ascending, and their places."""
    rows = []
    for slot in range(SLOTS):
        draws = ((_random(256, 2 + slot) >> np.uint64(11)).astype(float) + 0.5) / 2.0**53
        steps = [1]
        while steps[-1] < _LONGEST_WALK:
            steps.append(int(steps[-1] / draws[len(steps)]) + 1)
        rows.append([step - 1 for step in steps])
    longest = max(map(len, rows))
    table = np.array([row + [1 << 62] * (longest - len(row)) for row in rows], np.int64)
    order = np.argsort(table, axis=None, kind="stable")
    return table, table.ravel()[order], order


def characters(text: str) -> bytes:
    """Each character as one byte; ASCII as itself, others by a hash."""
    if text.isascii():
        return text.encode()
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return ((points ^ (points >> 8) * np.uint32(151)) & np.uint32(255)).astype(np.uint8).tobytes()


def walk(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Characters and the steps at which the walk has left each, for a piece of the text at a time."""
    place, reached = _walker()[0], 0
    for start in range(0, len(text), PIECE):
        seen = characters(text[start : start + PIECE])
        places = list(accumulate(seen, operator.getitem, initial=place))
        phases = np.fromiter(map(operator.itemgetter(256), places), np.int64, len(places))
        left = reached + np.cumsum((np.diff(phases) - 1) % PERIOD + 1)
        yield np.frombuffer(seen, np.uint8), left
        place, reached = places[-1], int(left[-1])


def fingerprint(text: str | None) -> bytes:
    """One byte for each slot. Null and empty texts share a fingerprint of zeros."""
    table, steps, order = _samples()
    seen_at, done, reached = np.zeros(table.size, np.uint8), 0, 0
    for seen, left in walk(text or ""):
        reached = int(left[-1])
        upto = int(np.searchsorted(steps, reached))
        seen_at[order[done:upto]] = seen[np.searchsorted(left, steps[done:upto], "right")]
        done = upto
    if not reached:
        return bytes(SLOTS)
    last = (table < reached).sum(1) - 1
    return seen_at.reshape(table.shape)[np.arange(SLOTS), last].tobytes()


def walk_likeness(one: str, two: str) -> float:
    """The share of all steps at which the walks over both texts see the same character."""
    sides = []
    for text in (one, two):
        pieces, before = [np.empty(0, np.uint8)], 0
        for seen, left in walk(text):
            pieces.append(np.repeat(seen, np.diff(left, prepend=before)))
            before = int(left[-1])
        sides.append(np.concatenate(pieces))
    common, longest = min(map(len, sides)), max(map(len, sides))
    return float((sides[0][:common] == sides[1][:common]).sum() / longest) if longest else 1.0


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with the fingerprint of each text column under its new name, as bytes.

    ``columns`` maps the names of text columns to those of the fingerprints.
    A text that several columns or rows of a batch hold is walked once.
    Null and empty texts have a fingerprint of zeros. An empty table gives an
    empty result.
    """
    texts = list(columns)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices(batch[texts[0]]):
                piece = batch.slice(start, len(part))
                start += len(part)
                given = [piece[name].to_pylist() for name in texts]
                known = {text: fingerprint(text) for text in set().union(*given)}
                found = [pa.array([known[text] for text in side], pa.binary()) for side in given]
                yield pa.RecordBatch.from_arrays([*piece.columns, *found], names=[*piece.schema.names, *columns.values()])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(describe, schema + "".join(f", `{name}` binary" for name in columns.values()))


def likeness(one: F.Column, two: F.Column) -> F.Column:
    """The share of slots in which two fingerprints agree, from 0 to 1."""
    agree = lambda count, slot: count + (F.substring(one, slot, F.lit(1)) == F.substring(two, slot, F.lit(1))).cast("int")
    return F.aggregate(F.sequence(F.lit(1), F.lit(SLOTS)), F.lit(0), agree) / SLOTS


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LIKENESS) -> DataFrame:
    """``id, fingerprint, component`` of every row: texts that a few edits turn into each other share a component.

    Texts that agree in all sampled slots of a band are candidates. Each is
    compared with the first of its band, then those still in different groups
    with each other, over the whole walks; at ``least`` likeness they link.
    The component is the smallest id that links reach. Equal texts are joined
    first and take part once.

    Null and empty texts link with nothing, nor does a row without an id.
    Rows that share an id are one document. An empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = stage(
        with_fingerprints(texts, {"text": "fingerprint"}).select("id", "fingerprint", F.char_length("text").alias("size"), F.sha2("text", 256).alias("digest")),
        "edit-fingerprints",
    )
    usable = described.where("size > 0 and id is not null")
    firsts = usable.groupBy("digest").agg(F.min("id").alias("first"), F.first("fingerprint").alias("fingerprint"))
    same = usable.join(firsts.select("digest", "first"), "digest").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    slots = _random(BANDS * BAND_SLOTS, 1000).astype(np.int64).reshape(BANDS, BAND_SLOTS) % SLOTS + 1
    bands = [F.concat(F.lit(bytes([n])), *(F.substring("fingerprint", int(slot), 1) for slot in row)) for n, row in enumerate(slots)]
    met = stage(firsts.select(F.col("first").alias("id"), F.explode(F.array(*bands)).alias("band")), "edit-bands")

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [walk_likeness(x.as_py(), y.as_py()) >= least for x, y in zip(batch["text_a"], batch["text_b"])]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(alike, f"a {id_type}, b {id_type}")

    leaders = met.groupBy("band").agg(F.min("id").alias("b"))
    links = stage(verified(met.join(leaders, "band").where("id <> b").select(F.col("id").alias("a"), "b").distinct()), "edit-links")
    grouped = met.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    across = grouped.alias("x").join(grouped.alias("y"), (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component")))
    more = verified(across.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    components = connected_components(links.union(more).union(same))
    return described.join(components, "id", "left").select("id", "fingerprint", F.coalesce("component", "id").alias("component"))
