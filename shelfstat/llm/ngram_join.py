"""Joining texts that share most of their word n-grams.

Every text is a set of word shingles. Two texts link when the Jaccard
similarity of their sets reaches a percentage. All sets are put in one order,
rarest shingle first; two similar sets must then share a shingle among the
first few of each, the prefix. Texts that meet on a prefix shingle are compared
only if their lengths, the places of that shingle and a parity sketch of the
remaining shingles allow enough overlap. However many shingles two texts meet
on, their sets are compared once.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.components import connected_components
from shelfstat.llm.shingles import each_text, released, shingle_sets
from shelfstat.session import discard, stage
from shelfstat.sources.tables import table_path

#: Least similarity in percent.
SIMILARITY = 80
#: Least and most slots of the table of shingle frequencies, powers of two; a slot takes a byte.
#: The table grows with the corpus, so that rare shingles stay apart from common ones. Its size only
#: sets the order of the shingles: beyond the most, more pairs are looked at, and the links are the same.
SLOTS = (1 << 20, 1 << 26)
#: Bytes of text for each slot.
SLOT_BYTES = 12
_PIECE = 1 << 18
#: Bits of the filter that keeps texts without a partner out of the comparison.
_FILTER_BITS = 1 << 22
_SKETCH = ["s0", "s1", "s2", "s3"]


def _slots(shingles: np.ndarray, slots: int) -> np.ndarray:
    return (shingles >> np.uint64(20)).astype(np.int64) & (slots - 1)


def shingle_ranks(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each slot are in ``texts(text)``, in quarters of a doubling.

    Counts of all texts are added up on the executors, one piece of the table
    at a time. A task counts to 255 in each slot, which is common enough.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = min(max(SLOTS[0], 1 << (size // SLOT_BYTES).bit_length()), SLOTS[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, held = np.zeros(slots, np.uint8), [], 0

        def add_up() -> None:
            found, times = np.unique(np.concatenate(waiting), return_counts=True)
            total[found] = np.minimum(total[found] + times, 255)

        for batch in released(batches):
            for shingles in shingle_sets(each_text(batch["text"])):
                waiting.append(_slots(shingles, slots))
                held += len(shingles)
                if held > 1 << 20:
                    add_up()
                    waiting, held = [], 0
        if held:
            add_up()
        for start in range(0, slots, _PIECE):
            yield _piece(start, total[start : start + _PIECE])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(batch["start"].to_pylist(), batch["counts"].to_pylist()):
                totals[start] = totals.get(start, 0) + np.frombuffer(zlib.decompress(counts), np.uint8).astype(np.uint32)
        for start, counts in totals.items():
            yield _piece(start, np.floor(4 * np.log2(counts + 1.0)).astype(np.uint8))

    form = "start long, counts binary"
    ranks = np.zeros(slots, np.uint8)
    for row in texts.mapInArrow(count, form).repartition("start").mapInArrow(add, form).collect():
        ranks[row["start"] : row["start"] + _PIECE] = np.frombuffer(zlib.decompress(row["counts"]), np.uint8)
    return ranks


def _piece(start: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"start": pa.array([start], pa.int64()), "counts": pa.array([zlib.compress(counts.tobytes(), 1)], pa.binary())})


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """256 bits as four integers: whether an odd number of shingles falls into each part of the hash range.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    odd = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _prefixes(texts: DataFrame, similarity: int) -> DataFrame:
    """``id, n_shingles, digest, s0..s3, prefix`` of every text: what the join needs to know of its set."""
    ranks = texts.sparkSession.sparkContext.broadcast(shingle_ranks(texts))
    id_type = texts.schema["id"].dataType.simpleString()
    fields = ["n_shingles", "digest", *_SKETCH, "prefix"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ranks.value
        for batch in released(batches):
            sizes, digests, sketches, prefixes = [], [], [], []
            for shingles in shingle_sets(each_text(batch["text"])):
                size = len(shingles)
                ordered = np.argsort(table[_slots(shingles, len(table))], kind="stable")
                prefix = ordered[: size - (size * similarity + 99) // 100 + 1]
                sizes.append(size)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if size else None)
                sketches.append(parity_sketch(shingles))
                prefixes.append(shingles[prefix].view(np.int64))
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            columns += [pa.array(x, pa.int64()) for x in (np.stack(sketches).T if sketches else [[]] * 4)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns, pa.array(prefixes, pa.list_(pa.int64()))], names=["id", *fields])

    schema = f"id {id_type}, n_shingles long, digest binary, s0 long, s1 long, s2 long, s3 long, prefix array<long>"
    return texts.mapInArrow(describe, schema)


def _may_link(a: str, b: str, similarity: int, first: bool = False) -> Column:
    """Whether two sets that share a shingle can be similar: length, positional and suffix filters.

    The overlap is at most what comes before the shared shingle in the shorter
    head and after it in the shorter tail, and the sets differ at least where
    their sketches do. With ``first``, the shingle is taken for the first one
    that the sets share, so that nothing before it counts. Similar sets pass at
    their first shared shingle; most others, whose rare shingles differ, pass
    at none.
    """
    n = lambda side: F.col(f"{side}.n_shingles")
    place = lambda side: F.col(f"{side}.place")
    both = n(a) + n(b)
    before = F.lit(0) if first else F.least(place(a), place(b))
    overlap = before + F.least(n(a) - place(a), n(b) - place(b))
    differ = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SKETCH), F.lit(0))
    return (
        (100 * F.least(n(a), n(b)) >= similarity * F.greatest(n(a), n(b)))
        & ((100 + similarity) * overlap >= similarity * both)
        & ((100 + similarity) * differ <= (100 - similarity) * both)
    )


def _verified(pairs: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough.

    A bit filter of fixed size keeps most texts that are in no pair from being
    hashed and shuffled; the join removes the rest.
    """
    spark = texts.sparkSession
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(_FILTER_BITS))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(slot("id").alias("slot"))
    bits = ids.groupBy((F.col("slot") / 32).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits"))
    wanted = np.zeros(_FILTER_BITS // 32, np.int64)
    for row in bits.collect():
        wanted[row["word"]] = row["bits"]
    filled = spark.sparkContext.broadcast(wanted)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                slots = part["slot"].to_numpy()
                part = part.filter(pa.array((filled.value[slots // 32] >> (slots % 32)) & 1 == 1))
                sets = [s.tobytes() for s in shingle_sets(each_text(part["text"]))]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.binary())], names=["id", "shingles"])

    id_type = texts.schema["id"].dataType.simpleString()
    sets = stage(texts.select("id", "text", slot("id").alias("slot")).mapInArrow(hashed, f"id {id_type}, shingles binary"), "shingle-sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["a_set"], batch["b_set"]):
                one, two = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * shared >= similarity * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = stage(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(similar, f"a {id_type}, b {id_type}"), "similar-pairs")
    discard(sets)
    return found


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """Every document's number of shingles and its group: ``id, n_shingles, component``.

    Documents are in one group when a chain of links joins them; the component
    is the smallest id of the group. Texts with equal sets are joined first and
    take part once. Then each text is compared with one text per prefix
    shingle, the one in which that shingle comes earliest, which links most
    copies of a common text without listing their pairs; all remaining pairs
    between different groups are compared after that.

    Null, empty and wordless texts have no shingles and link with nothing, nor
    does a row without an id. Rows that share an id are one document with
    several texts; each keeps its row. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    described = stage(_prefixes(texts, similarity), "shingle-prefixes")
    usable = described.where("n_shingles > 0 and id is not null")
    copies = usable.groupBy("digest").agg(F.min("id").alias("first"))
    same = usable.join(copies, "digest").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    firsts = copies.select(F.col("digest").alias("d"), F.col("first").alias("id"))
    distinct = stage(usable.join(firsts, "id").where("digest = d").drop("d", "digest"), "distinct-sets")

    entries = distinct.select("id", F.posexplode("prefix").alias("place", "shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1").select("shingle")
    sketches = distinct.select("id", "n_shingles", *_SKETCH)
    met = stage(entries.join(shared, "shingle").join(sketches, "id"), "shared-prefixes")
    discard(distinct)

    leaders = met.groupBy("shingle").agg(F.min(F.struct("place", "id", "n_shingles", *_SKETCH)).alias("first")).select("shingle", "first.*")
    by_leader = met.alias("x").join(leaders.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") != F.col("y.id")) & _may_link("x", "y", similarity))
    compared = stage(_pairs(by_leader), "leader-pairs")
    links = _verified(compared, texts, similarity)

    groups = stage(connected_components(links), "leader-groups")
    grouped = met.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    across = grouped.alias("x").join(
        grouped.alias("y"),
        (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component")) & _may_link("x", "y", similarity, first=True),
    )
    remaining = stage(_pairs(across).join(compared, ["a", "b"], "left_anti"), "remaining-pairs")
    discard(met)
    more = _verified(remaining, texts, similarity)
    components = connected_components(links.union(more).union(same))
    return described.join(components, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the document of the smallest id of each group of similar texts."""
    dropped = similar_groups(docs, id_col, text_col).where("id <> component").select(F.col("id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return similar_groups(spark.read.parquet(table_path(data_dir, "documents"))).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")
    )
