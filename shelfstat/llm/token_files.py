"""Token files: documents as fixed-length sequences in Arrow's random-access file format.

A file holds record batches of two columns, the token ids and the mask of a
sequence, both fixed-size lists. A memory-mapped reader reaches sequence ``i``
by its offset without parsing or copying. The documents of a file follow each
other in ascending id order; a second, small file lists where each begins.
"""

from __future__ import annotations

import functools
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfstat.session import shared_dir, stage
from shelfstat.sources.tables import table_path

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE = 2048
END_ID = 2
#: Sequences per record batch.
BATCH = 512
#: Words, and parts of words, whose ids a Python worker remembers from task to task; each takes about 200 bytes.
REMEMBERED = 600_000
#: Longer words and parts hardly come again and are not remembered.
LONGEST = 100
#: Bytes of text that are split into words at a time; a longer text is split alone.
SPLIT_BYTES = 1 << 20

#: How tokenizer files of one kind prepare a text: lower case, cut into letters, single digits and other runs.
CUTTING = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}
#: Characters that NFC leaves as they are and that have one lower case: ASCII, Latin and Cyrillic letters, dashes and quotes.
PLAIN = re.compile("[!-~À-ÖØ-öø-įı-ſЀ-ҁҊ-ԧ‐-‧]+")
#: The parts of a lower-case word of such characters.
PARTS = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ſЀ-ҁҊ-ԧ]+|[0-9]|[^a-z0-9ß-öø-ſЀ-ҁҊ-ԧ]+")


class PartIds(dict):
    """Ids of the parts of words as the model of ``tokenizer`` gives them, found when a part is first looked up."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        self.model, self.dtype = tokenizer.model, dtype
        self.shown = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        shown = part if part.isascii() else self.shown.pre_tokenize_str(part)[0][0]
        ids = np.array([token.id for token in self.model.tokenize(shown)], self.dtype).tobytes()
        if len(part) <= LONGEST:
            self[part] = ids
        return ids


class WordIds(dict):
    """Ids of words, encoded when a word is first looked up.

    Where a tokenizer file lower-cases words and cuts them as ``CUTTING``
    says, words of ``PLAIN`` characters are cut here, and only parts not seen
    before go to its model. All other words are encoded whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        with open(path, encoding="utf-8") as file:
            setup = json.load(file)
        added = setup["added_tokens"]
        self.cut = all(setup[step] == value for step, value in CUTTING.items()) and not any(token["normalized"] for token in added)
        self.added = re.compile("|".join(re.escape(token["content"]) for token in added) or "(?!)")
        self.parts = PartIds(self.tokenizer, self.dtype)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = word.decode()
        if self.cut and (text.isascii() and text.isprintable() or PLAIN.fullmatch(text)) and not self.added.search(text):
            ids = b"".join(map(self.parts.__getitem__, PARTS.findall(text.lower())))
        else:
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype).tobytes()
        if len(word) <= LONGEST:
            self[word] = ids
        return ids


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    For a tokenizer that drops white space and never joins characters across
    it, the ids of a text are those of its words in turn. Most words have been
    seen before, so few are encoded anew.
    """

    def __init__(self, path: str) -> None:
        self.known = WordIds(path)
        self.dtype = self.known.dtype

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        ids_of = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, (text or b"").split())), self.dtype) for text in texts]


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(path)


def _runs(texts: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """``texts`` in runs of about ``SPLIT_BYTES``, each with the place where it starts."""
    run, size, start = [], 0, 0
    for number, text in enumerate(texts):
        run.append(text.as_py())
        size += len(run[-1] or b"")
        if size >= SPLIT_BYTES or number == len(texts) - 1:
            yield start, run
            run, size, start = [], 0, number + 1


class SequenceFile:
    """Writes one file of sequences and its list of documents, a record batch at a time."""

    def __init__(self, path: str, dtype: np.dtype, length: int) -> None:
        self.length, self.dtype = length, dtype
        self.id_type = pa.from_numpy_dtype(dtype)
        store, place = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(place), recursive=True)
        lists = pa.schema([("input_ids", pa.list_(self.id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.starts = pa.schema([("id", pa.string()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        self.files = [store.open_output_stream(place), store.open_output_stream(place + ".docs")]
        self.sequences = pa.ipc.new_file(self.files[0], lists)
        self.documents = pa.ipc.new_file(self.files[1], self.starts)
        self.waiting: list[np.ndarray] = []
        self.held = self.written = 0

    def add(self, names: list[str | None], ids: list[np.ndarray]) -> None:
        sizes = np.array([len(x) for x in ids], np.int64)
        starts = self.written + self.held + np.cumsum(sizes) - sizes
        self.documents.write_batch(pa.record_batch([pa.array(names, pa.string()), pa.array(starts), pa.array(sizes)], schema=self.starts))
        for part in ids:
            self.waiting.append(part)
            self.held += len(part)
            if self.held >= BATCH * self.length:
                self._write(self.held // self.length)

    def _write(self, sequences: int) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(max(0, sequences * self.length - self.held), self.dtype)])
        size = sequences * self.length
        mask = np.arange(size) < self.held
        rest = ids[size:]
        for start in range(0, size, BATCH * self.length):
            end = start + BATCH * self.length
            lists = [
                pa.FixedSizeListArray.from_arrays(pa.array(x[start : min(end, size)]), self.length) for x in (ids[:size], mask)
            ]
            self.sequences.write_batch(pa.record_batch(lists, names=["input_ids", "mask"]))
        self.written += min(self.held, size)
        self.waiting, self.held = [rest], len(rest)

    def close(self) -> int:
        """The number of ids in the file, without the padding of the last sequence."""
        if self.held:
            self._write(-(-self.held // self.length))
        for x in (self.sequences, self.documents, *self.files):
            x.close()
        return self.written


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE, end_id: int = END_ID
) -> DataFrame:
    """Tokenize ``docs`` into files under ``folder``; returns ``part, path, n_tokens, first`` per file.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read, and ``folder`` one that they can all write to. Each document ends
    with ``end_id``; a null or empty text is that id alone. Files follow the
    order of the ids, then of the texts, so repeated rows stand side by side;
    ``first`` counts the ids in all files before. A task that runs again
    writes new files, and only those of finished tasks are listed. An empty
    table gives no file.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    parts = rows.repartitionByRange("id").sortWithinPartitions("id", "text").select(F.col("id").cast("string"), "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, file, part = word_tokenizer(tokenizer), None, TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        end = np.array([end_id], words.dtype)
        for batch in batches:
            for start, texts in _runs(batch["text"]):
                file = file or SequenceFile(path, words.dtype, length)
                file.add(batch["id"].slice(start, len(texts)).to_pylist(), [np.concatenate([x, end]) for x in words.encode(texts)])
        if file:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "n_tokens": pa.array([file.close()], pa.int64())})

    files = stage(parts.mapInArrow(write, "part int, path string, n_tokens long"), "token-files")
    before = F.sum("n_tokens").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    return files.withColumn("first", F.coalesce(before, F.lit(0)))


def sequences_in(path: str) -> pa.ipc.RecordBatchFileReader:
    """A reader of one file; on a local disk the batches are views of the mapped file."""
    store, place = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(place) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(place))


def documents_in(path: str) -> Iterator[tuple[str, int, list[np.ndarray]]]:
    """Each document's id, its start in the file and its ids, as the slices of the batches that it spans."""
    sequences = sequences_in(path)
    listed = sequences_in(path + ".docs")
    length = sequences.schema.field("input_ids").type.list_size
    ids, number, begins = np.array([]), -1, 0
    for k in range(listed.num_record_batches):
        for row in listed.get_batch(k).to_pylist():
            at, end, parts = row["start"], row["start"] + row["n_tokens"], []
            while at < end:
                while at >= begins + len(ids):
                    begins += len(ids)
                    number += 1
                    ids = sequences.get_batch(number)["input_ids"].flatten().to_numpy()
                parts.append(ids[at - begins : end - begins])
                at += len(parts[-1])
            yield row["id"], row["start"], parts


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """Documents as read back from the files: id, start among all ids, length and checksum.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows: list[tuple] = []
                for name, start, parts in documents_in(file["path"]):
                    check = 0
                    for part in parts:
                        check = zlib.crc32(part.astype("<u4").tobytes(), check)
                    rows.append((name, file["first"] + start, sum(map(len, parts)), check))
                    if len(rows) == 50_000:
                        yield _described(rows)
                        rows = []
                yield _described(rows)

    each = files.select("path", "first").repartition(max(1, files.count()))
    found = each.mapInArrow(read, "doc_id string, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))


def _described(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], [], []]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def tokenized_documents(docs: DataFrame, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write ``docs`` to token files and describe every document as read back from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = folder or f"{shared_dir(docs.sparkSession)}/shelfstat/tokens-{uuid.uuid4().hex}"
    return read_token_files(write_token_files(docs, folder, tokenizer), docs.schema["doc_id"].dataType.simpleString())


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenized into training files, with each one's place and checksum in them."""
    return tokenized_documents(spark.read.parquet(table_path(data_dir, "documents")))
