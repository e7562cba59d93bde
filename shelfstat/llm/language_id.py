"""Language identification by compression.

Each language has a zstandard dictionary of raw text: its most frequent words,
the commonest last. A text is compressed with every dictionary, and the
language whose dictionary makes it smallest wins. Words in place of running
text keep passages that are copied between languages from counting as a match.
A narrow margin between the two smallest sizes means that the text fits no
language better than another, so it can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfstat.sources.tables import table_path

UNKNOWN = "und"
#: Labelled documents per language that are read for its words.
SAMPLE_DOCS = 300
#: Words in each dictionary.
DICTIONARY_WORDS = 1500
#: A text is rejected when its best score is below this; equal sizes score 1/2 or less.
LEAST_SCORE = 0.6
#: Bytes compressed at a time, so that a long text leans on the dictionary and not on its own past.
CHUNK = 1000
LEVEL = 5
#: Keeps lower-case letters and all characters beyond ASCII.
_NO_LETTERS = r"[\x00-\x60\x7B-\x7F]+"
_LETTERS = bytes(c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))


def letters_of(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def language_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS, words: int = DICTIONARY_WORDS) -> dict[str, list[str]]:
    """The words that most texts of each label hold, the commonest first.

    They come from the ``sample_docs`` distinct whole texts with the lowest
    hashes of each label; rows without a label or without a letter in the text
    are not used. A first pass counts the distinct texts of each label, so that
    only a few times ``sample_docs`` of them are ranked.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("hash", F.xxhash64("text")).withColumn("place", F.pmod("hash", F.lit(1 << 30)))
    counts = rows.groupBy("lang").agg((F.lit(4.0 * sample_docs * (1 << 30)) / F.approx_count_distinct("hash")).alias("below"))
    # One row for each language: the filter runs where the texts are read, before any of them is shuffled.
    few = rows.join(F.broadcast(counts), "lang").where("place < below").dropDuplicates(["lang", "hash"])
    held = F.array_distinct(F.split(F.lower("text"), _NO_LETTERS))
    ranked = few.select("lang", "place", held.alias("words")).withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy("place", "words")))
    found = ranked.where(F.col("rank") <= sample_docs).select("lang", F.explode("words").alias("word")).where("word <> ''").groupBy("lang", "word").count()
    common = found.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("count"), "word"))).where(F.col("rank") <= words)
    chosen: dict[str, list[str]] = {}
    for row in common.orderBy("lang", "rank").select("lang", "word").collect():
        chosen.setdefault(row["lang"], []).append(row["word"])
    return chosen


def raw_dictionary(words: list[str]) -> bytes:
    """The words with the commonest last: matches near the end cost fewest bytes."""
    return " ".join(["", *reversed(words), ""]).encode()


class CompressionClassifier:
    """Scores texts by their compressed sizes under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            words = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)
            )

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and its share among weights that halve with each byte above the smallest size."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = b" " + letters_of(text) + b" "
        chunks = [data[i : i + CHUNK] for i in range(0, len(data), CHUNK)]
        sizes = np.array([sum(len(c.compress(chunk)) for chunk in chunks) for c in self.compressors])
        best = int(sizes.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(sizes[best] - sizes, -60.0)).sum())


def predict_language(docs: DataFrame, words: dict[str, list[str]], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected`` added.

    Null texts and texts without a letter are ``und`` with score 0 and
    rejected, as are all texts if no words are given. Whole texts are
    compressed. A column of ``docs`` with one of the new names is replaced;
    repeated rows are judged alike, and an empty table gives an empty result.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    place = docs.columns.index(text_col)
    model = docs.sparkSession.sparkContext.broadcast({lang: raw_dictionary(common) for lang, common in words.items()})
    fields = ", ".join(["lang_pred string", "score double", "rejected boolean"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(model.value)
        for batch in batches:
            found = [classifier.classify(t) for t in batch.column(place).to_pylist()]
            new = [
                pa.array([lang for lang, _ in found], pa.string()),
                pa.array([s for _, s in found], pa.float64()),
                pa.array([s < LEAST_SCORE for _, s in found], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "lang_pred", "score", "rejected"])

    schema = type(docs.schema)(docs.schema.fields + docs.sparkSession.createDataFrame([], fields).schema.fields)
    return docs.mapInArrow(score, schema)


def in_known_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text clearly fits one of the languages it was labelled with.

    Whole texts are judged, however long. Null texts and texts without letters
    fit no language; repeated rows are judged alike; an empty table stays empty.
    """
    words = language_words(docs, text_col, lang_col)
    model = docs.sparkSession.sparkContext.broadcast({lang: raw_dictionary(common) for lang, common in words.items()})

    @F.arrow_udf("boolean")
    def clear(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = CompressionClassifier(model.value)
        for texts in batches:
            yield pa.array([classifier.classify(text.as_py())[1] >= LEAST_SCORE for text in texts], pa.bool_())

    return docs.where(clear(text_col))


def fold_of(id_col: str, folds: int) -> Column:
    """The fold of a row, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    held_out = fold_of("doc_id", 4) == 2
    words = language_words(docs.where(~held_out))
    found = predict_language(docs.select("doc_id", "text"), words)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
