"""Matching the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into pieces of bytes. Where pieces of both end at
one byte, the text falls into groups: most hold one token of each side, some
several. Tokens whose bytes overlap are linked, and how many documents link a
pair of ids tells which token of one vocabulary stands for which of the other.

``alignment`` finds groups and links from the places where tokens end. While
tokens match one to one, the two lists of ends agree at a fixed shift of their
indices, so it doubles the stretch that it compares and jumps to the first
difference; only there does it step token by token, and the shift changes.

Tokens never reach across the space between two words, so a text's groups are
those of its words in turn. Words are aligned once and then remembered.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfstat.session import stage
from shelfstat.sources.tables import table_path

#: Characters of a long text that are aligned at a time.
PIECE = 1 << 20
#: The space between two words. Where no token of either side has a space after another character, texts are cut there.
CUT = re.compile(r" (?<=\S )(?=\S)")
JOINED = re.compile(r"\S ")
#: Characters of the words that an aligner remembers; each word counts as 16 more.
REMEMBERED = 8 << 20
#: Links counted at a time before equal pairs are added up.
COUNTED = 4 << 20
#: Rows of the pair table that a task keeps in memory.
KEPT_PAIRS = 8 << 20
#: Documents written or looked up at a time.
ROWS = 1000

#: How byte-level vocabularies of this kind cut a text into words.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The quicker encoder remembers each place in a run of white space, so longer runs go to the other.
LONG_SPACE = re.compile(r"\s{10000}")

#: Which sides' tokens end where a link ends.
FIRST, SECOND, BOTH = 1, 2, 3


def alignment(ends_a: list[int], ends_b: list[int]) -> bytearray:
    """The links of two tokenizations of the same bytes, in order, by which side's token ends with each.

    The arguments are where the tokens of each side end, ascending, with the
    same last end. The first link is that of both first tokens; after
    ``FIRST`` or ``SECOND`` that side's next token takes part, after ``BOTH``
    a group is complete and both sides go on.
    """
    links = bytearray()
    add, a, b, size = links.append, 0, 0, len(ends_a)
    while a < size:
        if ends_a[a] == ends_b[b]:
            run = step = 1
            while (part := ends_a[a + run : a + run + step]) and part == ends_b[b + run : b + run + step]:
                run += len(part)
                step *= 2
            while step > 1:
                step //= 2
                if (part := ends_a[a + run : a + run + step]) == ends_b[b + run : b + run + step]:
                    run += len(part)
            links += b"\3" * run
            a, b = a + run, b + run
            continue
        while (end_a := ends_a[a]) != (end_b := ends_b[b]):
            if end_a < end_b:
                a += 1
                add(FIRST)
            else:
                b += 1
                add(SECOND)
        a, b = a + 1, b + 1
        add(BOTH)
    return links


class ByteTokenizer:
    """A byte-level tokenizer file: ids of texts and the bytes of each id."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
        shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [byte for byte in range(256) if byte not in shown]
        byte_of = {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
        numbers = {bytes(map(byte_of.get, entry)): number for entry, number in model["vocab"].items() if all(x in byte_of for x in entry)}
        self.bytes_of = [b""] * (max(model["vocab"].values()) + 1)
        for entry, number in numbers.items():
            self.bytes_of[number] = entry
        self.path, self.slow, self.quick = path, None, None
        merged = ["".join(x) if isinstance(x, list) else x.replace(" ", "") for x in model["merges"]]
        if [model["vocab"][x] for x in merged] == list(range(256, 256 + len(merged))):
            import tiktoken

            # Ids in the order of the merges are all that this encoder needs to know.
            ranks = {entry: number for entry, number in numbers.items() if number < 256 + len(merged)}
            self.quick = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Ids of a text; special tokens in it are plain text."""
        if self.quick and not LONG_SPACE.search(text):
            return self.quick.encode_ordinary(text)
        if not self.slow:
            from tokenizers import Tokenizer

            self.slow = Tokenizer.from_file(self.path)
            self.slow.encode_special_tokens = True
        return self.slow.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A sentence-piece model that puts a space before each text: ids of texts and the bytes of each id."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes_of = []
        for number in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(number)
            self.bytes_of.append(bytes([int(piece[3:-1], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode())

    def encode(self, text: str) -> list[int]:
        """Ids of a text that begins with the space which the model adds itself."""
        return self.model.encode(text[1:])


class Aligner:
    """Aligns the tokens of two tokenizers in whole texts."""

    def __init__(self, tokenizer_a: str, tokenizer_b: str) -> None:
        self.a, self.b = ByteTokenizer(tokenizer_a), PieceTokenizer(tokenizer_b)
        self.lengths_a, self.lengths_b = (np.array([len(x) for x in side.bytes_of], np.int64) for side in (self.a, self.b))
        # Every id as it is written in a group: first side within and at its end, then the second side.
        sizes = [(len(self.lengths_a), b","), (len(self.lengths_a), b"|"), (len(self.lengths_b), b","), (len(self.lengths_b), b";")]
        self.written = [b"%d%s" % (number, mark) for size, mark in sizes for number in range(size)]
        self.lengths_written = np.array([len(x) for x in self.written], np.int64)
        joined = any(JOINED.search(x.decode(errors="replace")) for x in self.a.bytes_of + self.b.bytes_of)
        self.cut = re.compile("(?!)") if joined else CUT
        # Of each word its groups as written, its links, and which sides' tokens end with them.
        self.known: dict[str, tuple[bytes, bytes, bytes]] = {}
        self.held = 0

    def describe(self, text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        """A text's tokens on both sides, groups, the checksum of its groups, and its links as ``a * size of b's vocabulary + b``."""
        nothing = (0, 0, 0, "", np.empty(0, np.uint32))
        if not text:
            return nothing
        start, counts = 0, np.zeros(3, np.int64)
        check, found = hashlib.sha256(), []
        while start < len(text):
            cut = self.cut.search(text, start + PIECE)
            words = self.cut.split(text[start : cut.start() if cut else len(text)])
            if not self._learn([word for word in dict.fromkeys(words) if word not in self.known]):
                return nothing
            written, links, ends = zip(*map(self.known.__getitem__, words))
            check.update((b";" if start else b"") + b";".join(written))
            ends = b"".join(ends)
            groups = ends.count(BOTH)
            counts += (ends.count(FIRST) + groups, ends.count(SECOND) + groups, groups)
            found.append(np.frombuffer(b"".join(links), np.uint32))
            start = cut.end() if cut else len(text)
            if self.held > REMEMBERED:
                self.known, self.held = {}, 0
        return *counts.tolist(), check.hexdigest(), np.concatenate(found)

    def _learn(self, words: list[str]) -> bool:
        """Align new words as one text; false if a tokenizer does not give it back. Only the last may end with white space."""
        if not words:
            return True
        text = " " + " ".join(words)
        ids_a, ids_b = self.a.encode(text), self.b.encode(text)
        data = text.encode()
        if not b"".join([self.a.bytes_of[i] for i in ids_a]) == data == b"".join([self.b.bytes_of[i] for i in ids_b]):
            return False
        sizes = [len(word) + 1 for word in (words if len(data) == len(text) else map(str.encode, words))]
        self.known.update(zip(words, self._aligned(np.array(ids_a), np.array(ids_b), np.cumsum(sizes))))
        self.held += len(text) + 16 * len(words)
        return True

    def _aligned(self, a: np.ndarray, b: np.ndarray, stops: np.ndarray) -> Iterator[tuple[bytes, bytes, bytes]]:
        """Groups, links and their ends for each stretch of bytes up to the next of ``stops``, where tokens of both sides end."""
        ends_a = np.cumsum(self.lengths_a[a])
        found = bytes(alignment(ends_a.tolist(), np.cumsum(self.lengths_b[b]).tolist()))
        ends = np.frombuffer(found, np.uint8)
        closed = ends == BOTH
        at_a, at_b = np.flatnonzero(ends & FIRST), np.flatnonzero(ends & SECOND)
        # The token of each side in every link: as many as ended before it.
        done_a, done_b = np.cumsum(ends & FIRST, dtype=np.int64), np.cumsum(ends >> 1, dtype=np.int64)
        pairs = (a[done_a - (ends & FIRST)] * len(self.lengths_b) + b[done_b - (ends >> 1)]).astype(np.uint32).tobytes()

        # A group is written with all its tokens of one side before those of the other.
        group = np.cumsum(closed) - closed
        through_a, before_b = done_a[closed], np.concatenate(([0], done_b[closed]))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[group[at_a]]] = a + len(self.lengths_a) * closed[at_a]
        order[np.arange(len(b)) + through_a[group[at_b]]] = b + len(self.lengths_b) * closed[at_b] + 2 * len(self.lengths_a)
        written = b"".join(map(self.written.__getitem__, order.tolist()))

        last = at_a[np.searchsorted(ends_a, stops)]
        places = np.cumsum(self.lengths_written[order])[done_a[last] + done_b[last] - 1].tolist()
        place = link = 0
        for next_place, next_link in zip(places, (last + 1).tolist()):
            yield written[place : next_place - 1], pairs[4 * link : 4 * next_link], found[link:next_link]
            place, link = next_place, next_link


@functools.lru_cache(maxsize=1)
def aligner(tokenizer_a: str, tokenizer_b: str) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(tokenizer_a, tokenizer_b)


def aligned_texts(rows: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """``id, n_a, n_b, n_groups, groups_sha256, pairs, times`` of ``rows(id, text)``: the distinct links of each text and how often it has them."""
    names = ["id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary()]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(tokenizer_a, tokenizer_b)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part, found = batch.slice(start, ROWS), []
                for text in part["text"]:
                    *sizes, links = tokens.describe(text.as_py())
                    pairs, times = np.unique(links, return_counts=True)
                    found.append((*sizes, pairs.tobytes(), times.astype(np.uint32).tobytes()))
                yield pa.RecordBatch.from_arrays([part["id"], *(pa.array(c, t) for c, t in zip(zip(*found), types))], names=names)

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(align, f"id {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string, pairs binary, times binary")


def _numbers(values: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), np.uint32) for value in values]


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """``pair, docs, best``: how many texts have each link, and whether no other link of its first id is in more.

    ``width`` is the size of the second vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [np.empty(0, np.uint32)], 0
        for batch in batches:
            for pairs in _numbers(batch["pairs"]):
                waiting.append(pairs)
                held += len(pairs)
                if held > COUNTED:
                    yield _counted(waiting)
                    waiting, held = [np.empty(0, np.uint32)], 0
        yield _counted(waiting)

    found = aligned.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    most = F.max("docs").over(W.partitionBy(F.floor(F.col("pair") / width)))
    return found.select("pair", "docs", (F.col("docs") == most).alias("best"))


def _counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
    pairs, docs = np.unique(np.concatenate(waiting), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(docs)], names=["pair", "docs"])


class PairTable:
    """Looks pairs up in the sorted files of a pair table, of which only some are in memory at a time."""

    def __init__(self, files: list[tuple[str, int, int]]) -> None:
        self.files = files
        self.loaded: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def _file(self, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if path not in self.loaded:
            store, place = fs.FileSystem.from_uri(path)
            table = pq.read_table(place, filesystem=store, partitioning=None)
            while self.loaded and table.num_rows + sum(len(x[0]) for x in self.loaded.values()) > KEPT_PAIRS:
                self.loaded.pop(next(iter(self.loaded)))
            self.loaded[path] = tuple(table[name].to_numpy() for name in ("pair", "docs", "best"))
        return self.loaded[path]

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and whether it is the best, for each of the ascending ``pairs``."""
        docs, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        for path, low, high in self.files:
            start, stop = np.searchsorted(pairs, [low, high + 1])
            if start < stop:
                known, counts, flags = self._file(path)
                at = np.searchsorted(known, pairs[start:stop])
                docs[start:stop], best[start:stop] = counts[at], flags[at]
        return docs, best


def aligned_documents(
    docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers match in each row of ``docs``.

    Returns ``id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``. The arguments name a byte-level tokenizer file, which
    reads a space and the text, and a sentence-piece model, which adds that
    space itself; every executor must reach both. Special tokens in a text are
    plain text.

    ``n_links`` counts all pairs of overlapping tokens, ``count_sum`` adds up
    how many documents link each such pair, and ``n_best`` counts the links
    with which that id of the first side occurs in most documents. The
    checksum is that of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer does not give back byte
    by byte, have no tokens: zeros and an empty checksum. Repeated rows count
    as documents of their own. An empty table gives an empty result.

    Texts are tokenized once; their distinct links and the table of all pairs
    are kept in the shared folder. The pair table is sorted, and tasks load
    the files of it that they need.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = stage(aligned_texts(rows, tokenizer_a, tokenizer_b), "aligned-texts")
    pairs = pair_counts(aligned, len(PieceTokenizer(tokenizer_b).bytes_of))
    table = stage(pairs.repartitionByRange("pair").sortWithinPartitions("pair"), "token-pairs")
    spans = table.groupBy(F.input_file_name().alias("path")).agg(F.min("pair").alias("low"), F.max("pair").alias("high")).orderBy("low")
    files = [tuple(row) for row in spans.collect()]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PairTable(files)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                pairs, times = _numbers(part["pairs"]), np.concatenate(_numbers(part["times"]))
                owners = np.repeat(np.arange(len(pairs)), [len(x) for x in pairs])
                distinct, places = np.unique(np.concatenate(pairs), return_inverse=True)
                counts, best = known.find(distinct.astype(np.int64))
                # The sums are whole numbers far below 2**53, which doubles hold exactly.
                summed = [np.bincount(owners, weights=times * x, minlength=len(pairs)) for x in (np.ones(len(times)), best[places], counts[places])]
                sums = [pa.array(x.astype(np.int64)) for x in summed]
                names = ["id", "n_a", "n_b", "n_groups"]
                columns = [*(part[name] for name in names), *sums, part["groups_sha256"]]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "n_links", "n_best", "count_sum", "groups_sha256"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return aligned.mapInArrow(
        add_up, f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the sentence-piece tokens of every document match."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = aligned_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")
