"""Toxicity scores from a factorization machine over hashed words.

Besides a weight for every word, the model learns a short vector for it; the
product of two words' vectors is added when both occur in a text. So it can
find a text toxic for a combination, such as an insult beside the name of a
group, that neither word would make toxic alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm.language_id import fold_of
from shelfstat.llm.shingles import each_text, hashed_words
from shelfstat.sources.tables import table_path

#: Labelled documents that are read at most; those with the lowest hashes of their ids.
SAMPLE_DOCS = 20_000
TERMS = 1 << 20
#: Terms that the model may use, those that tell the labels apart best.
MODEL_TERMS = 1024
FACTORS = 4
STEPS, RATE, DECAY = 400, 0.05, 2e-5
THRESHOLD = 0.7
#: Lower-cases A-Z; every other ASCII character but letters parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))


def terms_of(texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
    """The distinct hashed words of each whole text."""
    for words in hashed_words(texts, _LETTERS):
        yield np.unique((words >> np.uint64(44)).astype(np.int32))


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum of products of vectors`` over the terms of a text, as a probability."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        places = np.searchsorted(self.terms, found)
        places = places[(places < len(self.terms)) & (np.append(self.terms, -1)[places] == found)]
        chosen = self.vectors[places]
        pairs = (chosen.sum(0) ** 2 - (chosen**2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[places].sum() + pairs, -30, 30))))


def telling_terms(texts: list[np.ndarray], toxic: np.ndarray, most: int = MODEL_TERMS) -> np.ndarray:
    """The terms whose occurrence depends on the label more than chance allows among so many terms."""
    if not texts:
        return np.empty(0, np.int32)
    terms, places = np.unique(np.concatenate(texts), return_inverse=True)
    label = np.repeat(toxic, [len(t) for t in texts])
    in_all = np.bincount(places, minlength=len(terms)).astype(float)
    in_toxic = np.bincount(places, weights=label, minlength=len(terms))
    rows, hits = float(len(texts)), float(toxic.sum())

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-12) / np.maximum(expected, 1e-12)), 0.0)

    share = hits / rows
    signal = 2 * (
        part(in_toxic, in_all * share)
        + part(in_all - in_toxic, in_all * (1 - share))
        + part(hits - in_toxic, (rows - in_all) * share)
        + part(rows - hits - in_all + in_toxic, (rows - in_all) * (1 - share))
    )
    best = np.argsort(-signal, kind="stable")[:most]
    return np.sort(terms[best[signal[best] > 2 * np.log(len(terms) + 1) - 3]])


def train(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 3) -> FactorizationMachine:
    """Fit the model to the terms of labelled texts; without both labels it gives their share."""
    share = (toxic.sum() + 0.5) / (len(toxic) + 1.0)
    terms = telling_terms(texts, toxic)
    rng = np.random.default_rng(seed)
    given = np.zeros((len(texts), len(terms)), np.float32)
    for row, found in enumerate(texts):
        given[row, np.isin(terms, found, assume_unique=True)] = 1
    bias = np.log(share / (1 - share))
    state = np.hstack([np.zeros((len(terms), 1)), rng.normal(0, 0.02, (len(terms), FACTORS))])
    mean, square, bias_mean, bias_square = np.zeros_like(state), np.zeros_like(state), 0.0, 0.0
    for step in range(1, STEPS + 1 if len(terms) else 1):
        vectors = state[:, 1:]
        found = (given @ np.hstack([state, (vectors**2).sum(1, keepdims=True)]).astype(np.float32)).astype(float)
        raw = bias + found[:, 0] + ((found[:, 1:-1] ** 2).sum(1) - found[:, -1]) / 2
        error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic) / len(toxic))[:, None]
        slope = (given.T @ np.hstack([error, error * found[:, 1:-1]]).astype(np.float32)).astype(float)
        slope[:, 1:] -= slope[:, :1] * vectors
        slope += DECAY * state
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        bias_mean += 0.1 * (error.sum() - bias_mean)
        bias_square += 0.01 * (error.sum() ** 2 - bias_square)
        ahead, wide = 1 - 0.9**step, 1 - 0.99**step
        state = state - RATE * (mean / ahead) / (np.sqrt(square / wide) + 1e-8)
        bias -= RATE * (bias_mean / ahead) / (np.sqrt(bias_square / wide) + 1e-8)
    return FactorizationMachine(terms, float(bias), state[:, 0], state[:, 1:])


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> FactorizationMachine:
    """Train on the documents with a label of 0 or 1, at most ``sample_docs`` of them."""
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
        .where("id is not null and toxic in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "toxic")
        .limit(sample_docs)
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(F.broadcast(chosen), "id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([t.tobytes() for t in terms_of(each_text(batch["text"]))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), found], names=["toxic", "terms"])

    found = sorted((r["toxic"], bytes(r["terms"])) for r in rows.select("toxic", "text").mapInArrow(read, "toxic int, terms binary").collect())
    return train([np.frombuffer(t, np.int32) for _, t in found], np.array([float(y) for y, _ in found]))


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` of every row of ``docs``, from its whole text.

    A null or empty text has the score of a text without known words.
    Repeated rows score alike, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(found) for found in terms_of(each_text(batch["text"]))]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())], names=["id", "score"])

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = fold_of("doc_id", 3) == 1
    found = toxicity_scores(docs, train_on(docs, labels.where(~held_out)))
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
