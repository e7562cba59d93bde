"""Near-duplicate embeddings by sorted projection passes.

Every vector gets one key per pass: the signs of its projections on random
directions, concatenated. Sorted by such a key, close vectors tend to stand
close together, so each is compared with a bounded window of neighbours; the
links of all passes together form the groups of near-duplicates.

Vectors of a label often point in similar directions, which leaves their signs
little to tell apart. So they are projected from the middle of their label, and
the number of passes follows from how a sample of each label lies around it:
large and dense labels need more.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfstat.llm.components import connected_components
from shelfstat.session import stage
from shelfstat.sources.tables import table_path

COSINE = 0.93
#: Expected share of the pairs at exactly the least cosine that meet in a window of some pass; closer pairs meet more often.
RECALL = 0.9999
#: Neighbours before and after it that a vector is compared with in each pass, at least.
WINDOW = 512
#: Vectors compared in one piece of work, besides the window before them.
BLOCK = 1024
#: Passes whose sorted vectors are on disk at the same time.
PASSES_AT_ONCE = 4
#: About as many vectors of each label tell how many passes it needs.
SAMPLE = 400
#: Pieces of a large group that one task compares with the whole group.
PIECES = 16
SEED = 11


def passes_needed(sample: np.ndarray, vectors: int, cosine: float = COSINE, window: int = WINDOW, recall: float = RECALL) -> int:
    """Passes after which pairs at ``cosine`` have met with probability ``recall``, in a label of ``vectors`` vectors.

    ``sample`` holds unit vectors of the label. Two vectors at an angle agree
    in one sign with probability 1 - angle / pi. So the sample tells how many
    signs leave no more than ``window`` vectors beside a given one, and how
    often a vector at ``cosine`` from it shares all of those. Vectors that link
    with it anyway don't count as a crowd.

    After ``vectors / window`` passes as many pairs were compared as there
    are; no label gets more passes than that.
    """
    most = math.ceil(vectors / window)
    if most <= 1 or len(sample) < 2:
        return 1
    centre = sample.mean(0)
    around = _scaled(sample - centre)
    agree = 1 - np.arccos(np.clip(around @ around.T, -1, 1)) / math.pi
    agree[sample @ sample.T >= cosine] = 0
    others = np.roll(sample, 1, axis=0)
    aside = _scaled(others - (others * sample).sum(1, keepdims=True) * sample)
    partners = _scaled(cosine * sample + math.sqrt(1 - cosine**2) * aside - centre)
    close = 1 - np.arccos(np.clip((partners * around).sum(1), -1, 1)) / math.pi
    signs, shared = np.full(len(sample), 64), np.ones_like(agree)
    for number in range(64):
        signs[(vectors * shared.mean(1) <= window) & (signs == 64)] = number
        shared *= agree
    apart = 1 - close**signs
    passes = 1
    while passes < most and (apart**passes).mean() > 1 - recall:
        passes += 1 + passes // 16
    return min(passes, most)


def _scaled(rows: np.ndarray) -> np.ndarray:
    """``rows`` at length 1; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable_vectors(rows: DataFrame) -> DataFrame:
    """``id, digest, part, vector`` of every usable vector, in the precision it came in.

    ``digest`` is equal for equal vectors of one label, ``part`` for vectors
    that may link: those of one label and length.
    """
    id_type, vector_type = (rows.schema[name].dataType.simpleString() for name in ("id", "vector"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, digests, parts = [], [], []
            for number, (label, vector) in enumerate(zip(batch["label"].to_pylist(), batch["vector"])):
                if label is None or not vector.is_valid or vector.values.null_count:
                    continue
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
                largest = np.abs(values).max(initial=0.0)
                if not np.isfinite(largest) or largest == 0:
                    continue
                name = f"{len(values)}:{label}"
                kept.append(number)
                parts.append(name)
                digests.append(hashlib.blake2b(values.tobytes() + name.encode(), digest_size=16).digest())
            usable = batch.take(pa.array(kept, pa.int64()))
            columns = [usable["id"], pa.array(digests, pa.binary()), pa.array(parts, pa.string()), usable["vector"]]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "digest", "part", "vector"])

    return rows.mapInArrow(describe, f"id {id_type}, digest binary, part string, vector {vector_type}")


def _most_passes(vectors: DataFrame, sizes: DataFrame, cosine: float, window: int, recall: float) -> int:
    """The passes that the label with the greatest need takes, by a sample of each label."""
    large = sizes.where(F.col("size") > window)
    chance = F.lit(SAMPLE) / F.col("size") * (1 << 30)
    sample = vectors.select("part", "digest", "vector").join(large.select("part", "size"), "part").where(F.pmod(F.xxhash64("digest"), F.lit(1 << 30)) < chance)

    def judge(table: pa.Table) -> pa.Table:
        return pa.table({"passes": [passes_needed(_matrix(table["vector"]), table["size"][0].as_py(), cosine, window, recall)]})

    needed = sample.groupBy("part").applyInArrow(judge, "passes long")
    return needed.agg(F.max("passes")).first()[0] or 1


def _keys(vectors: DataFrame, middles: DataFrame, passes: range, seed: int) -> DataFrame:
    """``id, part, keys``: one key per pass for every vector."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        for batch in batches:
            keys = np.empty((len(batch), len(passes)), np.int64)
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for length in np.unique(lengths):
                if length not in directions:
                    directions[length] = np.concatenate([np.random.default_rng([seed, number]).normal(size=(64, length)) for number in passes])
                rows = np.flatnonzero(lengths == length)
                some = batch.take(pa.array(rows))
                middle = pc.list_flatten(some["centre"]).to_numpy().reshape(len(rows), -1) / some["size"].to_numpy()[:, None]
                signs = (_matrix(some["vector"]) - middle) @ directions[length].T > 0
                keys[rows] = np.packbits(signs, axis=1).view(">i8")
            yield pa.RecordBatch.from_arrays([batch["id"], batch["part"], pa.array(list(keys), pa.list_(pa.int64()))], names=["id", "part", "keys"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.join(middles, "part").select("id", "part", "vector", "centre", "size").mapInArrow(project, f"id {id_type}, part string, keys array<long>")


def _places(vectors: DataFrame, middles: DataFrame, passes: range, seed: int) -> DataFrame:
    """``id, rank``: the place of each vector in each pass, in one running count over the passes."""
    keys = _keys(vectors, middles, passes, seed).select("id", "part", F.posexplode("keys").alias("pass", "key"))
    order = ["pass", "part", "key", "id"]
    in_order = keys.repartitionByRange(*order).sortWithinPartitions(*order).select("id", F.monotonically_increasing_id().alias("row"))
    numbered = stage(in_order, "projection-order").select("id", F.shiftright("row", 33).alias("task"), F.col("row").bitwiseAND((1 << 33) - 1).alias("row"))
    before = W.orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    starts = numbered.groupBy("task").count().select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return numbered.join(F.broadcast(starts), "task").select("id", (F.col("start") + F.col("row")).alias("rank"))


def _neighbour_links(vectors: DataFrame, middles: DataFrame, cosine: float, passes: range, window: int, block: int, seed: int) -> DataFrame:
    """Links ``(a, b)`` that join all vectors linked within a block and the window before it; at most one per vector and block."""
    id_type = vectors.schema["id"].dataType.simpleString()
    blocks = F.array_distinct(F.array(F.floor(F.col("rank") / block), F.floor((F.col("rank") - window) / block)))
    placed = _places(vectors, middles, passes, seed).withColumn("block", F.explode(blocks)).where("block >= 0")

    def link(table: pa.Table) -> pa.Table:
        parts = np.array(table["part"].to_pylist())
        ends: tuple[list[int], list[int]] = ([], [])
        for part in np.unique(parts):
            rows = np.flatnonzero(parts == part)
            units = _matrix(table["vector"].take(pa.array(rows)))
            for group in _groups(units @ units.T >= cosine):
                ends[0].extend(rows[group[1:]])
                ends[1].extend([rows[group[0]]] * (len(group) - 1))
        ids = table["id"].combine_chunks()
        return pa.table({"a": ids.take(pa.array(ends[0], pa.int64())), "b": ids.take(pa.array(ends[1], pa.int64()))})

    compared = placed.select("id", "block").join(vectors.select("id", "part", "vector"), "id").groupBy("block")
    return compared.applyInArrow(link, f"a {id_type}, b {id_type}").distinct()


def _groups(joined: np.ndarray) -> Iterator[np.ndarray]:
    """The connected groups of two or more rows of a symmetric matrix."""
    open_rows = joined.sum(1) > 1
    while open_rows.any():
        group = np.zeros(len(joined), bool)
        edge = np.array([open_rows.argmax()])
        while len(edge):
            group[edge] = True
            edge = np.flatnonzero(joined[edge].any(0) & ~group)
        open_rows &= ~group
        yield np.flatnonzero(group)


def _link_counts(members: DataFrame, cosine: float, block: int) -> DataFrame:
    """``id, linked``: how many vectors of its group each of ``members(id, component, copies, vector)`` links with.

    Vectors within half the angle of their group's centre all link with each
    other and are only counted. The others are compared with the whole group,
    in pieces of about ``block`` vectors; a large group is spread over tasks.
    """
    id_type, vector_type = (members.schema[name].dataType.simpleString() for name in ("id", "vector"))
    sums = _centres(members, "component")
    half = math.sqrt((1 + cosine) / 2) + 1e-9

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            core = []
            for row in range(len(batch)):
                unit, middle = _matrix(batch["vector"].slice(row, 1))[0], batch["centre"][row].values.to_numpy()
                core.append(bool(unit @ middle >= half * np.linalg.norm(middle)))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in fields], pa.array(core, pa.bool_())], names=[*fields, "core"])

    fields = ["id", "component", "copies", "vector"]
    placed = stage(
        members.join(sums, "component").select(*fields, "centre").mapInArrow(inside, f"id {id_type}, component {id_type}, copies long, vector {vector_type}, core boolean"),
        "vector-groups",
    )
    cores = placed.where("core").groupBy("component").agg(F.sum("copies").alias("in_core"))
    sizes = placed.groupBy("component").agg(F.ceil(F.count("*") / block).alias("pieces"), F.min("core").alias("all_core")).where("not all_core")
    cut = placed.join(sizes, "component").withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces")))
    pieces = cut.groupBy("component", "pieces", "piece").agg(F.collect_list(F.struct("id", "copies", "vector", "core")).alias("rows"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two in zip(batch["ones"], batch["twos"]):
                x, y = (pa.RecordBatch.from_struct_array(side.values) for side in (one, two))
                inner = np.array(x["core"].to_pylist())[:, None] & np.array(y["core"].to_pylist())[None, :]
                near = (_matrix(x["vector"]) @ _matrix(y["vector"]).T >= cosine) & ~inner
                found = near @ y["copies"].to_numpy()
                yield pa.RecordBatch.from_arrays([x["id"], pa.array(found, pa.int64())], names=["id", "linked"])

    tasks = F.ceil(F.col("pieces") / PIECES)
    ones = pieces.select("component", F.pmod("piece", tasks).alias("task"), F.col("rows").alias("ones"))
    twos = pieces.select("component", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1)).alias("task"), F.col("rows").alias("twos"))
    others = ones.join(twos, ["component", "task"]).select("ones", "twos").mapInArrow(compare, f"id {id_type}, linked long")
    counted = placed.where("core").join(cores, "component").select("id", F.col("in_core").alias("linked"))
    return counted.union(others).groupBy("id").agg(F.sum("linked").alias("linked"))


def _centres(vectors: DataFrame, key: str) -> DataFrame:
    """``key, centre``: the sum of the unit vectors of each group, added up in every task first."""
    form = f"{key} {vectors.schema[key].dataType.simpleString()}, centre array<double>"

    def add(name: str):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict = {}
            for batch in batches:
                for row, group in enumerate(batch[key].to_pylist()):
                    one = _matrix(batch[name].slice(row, 1))[0] if name == "vector" else batch[name][row].values.to_numpy()
                    sums[group] = sums.get(group, 0) + one
            names = list(sums)
            for start in range(0, len(names), 10_000):
                some = names[start : start + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some, batch[key].type), pa.array([sums[c] for c in some], pa.list_(pa.float64()))], names=[key, "centre"]
                )

        return run

    return vectors.select(key, "vector").mapInArrow(add("vector"), form).repartition(key).mapInArrow(add("centre"), form)


def _vector_groups(vectors: DataFrame, cosine: float, recall: float, window: int, block: int, seed: int) -> DataFrame:
    """``id, component`` of every vector that links with another one, by a few passes at a time."""
    sizes = vectors.groupBy("part").agg(F.count("*").alias("size"))
    middles = stage(_centres(vectors, "part").join(sizes, "part"), "label-centres")
    passes = _most_passes(vectors, middles, cosine, window, recall)
    links = [
        stage(_neighbour_links(vectors, middles, cosine, range(start, min(start + PASSES_AT_ONCE, passes)), window, block, seed), "projection-links")
        for start in range(0, passes, PASSES_AT_ONCE)
    ]
    return stage(connected_components(reduce(DataFrame.union, links)), "vector-components")


def near_duplicate_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = COSINE,
    recall: float = RECALL,
    window: int = WINDOW,
    block: int = BLOCK,
    seed: int = SEED,
) -> DataFrame:
    """``id, n_links, component`` for every row: how many vectors it links with, and its group.

    Vectors link when their labels are equal and their cosine, in double
    precision, is at least ``cosine``. Equal vectors are compared once. Groups
    come from the links found in the sorted passes; within a group every link
    is counted, however large it is. The number of passes follows from a sample
    of each label, so that the expected ``recall`` of links is the same at
    every size and however the vectors lie.

    A vector that is null, zero, or holds null or non-finite numbers, or has a
    null label or id, links with nothing. Vectors of different lengths do not
    link. Rows that share an id are counted as one vector each but form one
    group. An empty table gives an empty result. ``window`` is at most ``block``.
    """
    if window > block:
        raise ValueError(f"a window of {window} vectors does not fit in a block of {block}")
    named = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    every = stage(_usable_vectors(named.where("id is not null")), "usable-vectors")
    copies = every.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    same = every.select("id", "digest").join(copies, "digest")
    firsts = same.groupBy("first").agg(F.max("copies").alias("copies")).withColumnRenamed("first", "id")
    vectors = stage(every.join(firsts, "id").dropDuplicates(["id"]), "distinct-vectors")

    groups = _vector_groups(vectors, cosine, recall, window, block, seed)
    counts = _link_counts(vectors.join(groups, "id").select("id", "component", "copies", "vector"), cosine, block)
    known = firsts.join(groups, "id", "left").join(counts, "id", "left").select(
        F.col("id").alias("first"), F.coalesce("component", "id").alias("component"), F.coalesce("linked", "copies").alias("linked")
    )
    found = same.join(known, "first").groupBy("id").agg(F.min("component").alias("component"), F.max("linked").alias("linked"))
    return named.select("id").join(found, "id", "left").select(
        "id", F.coalesce(F.col("linked") - 1, F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )


def run_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label; the vector of the smallest id of a group is kept."""
    found = near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )
