"""From raw documents to token files for language-model training.

Each stage is a function of (spark, documents, data folder). Its result is
written as Parquet and is the next stage's input, so no stage repeats the work
of those before it. A run that was stopped begins anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat.llm.decontamination import without_benchmark
from shelfstat.llm.language_id import in_known_language
from shelfstat.llm.ngram_join import one_of_each_group
from shelfstat.llm.source_mixing import mixed_documents
from shelfstat.llm.token_files import tokenized_documents
from shelfstat.session import stage
from shelfstat.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text clearly fits one of the corpus' languages."""
    return in_known_language(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: documents repeated, cut or left out so that each source reaches its target."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix, described by document as read back from them."""
    return tokenized_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the folder's ``documents`` and describe the token files written."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, function) in enumerate(STAGES):
        docs = stage(function(spark, docs, data_dir), f"corpus-{number}")
    return docs
