"""Builds a training corpus from raw documents.

Toxic documents, near duplicates and documents with benchmark passages go;
sources are then mixed to their weights and the result is written as token ids.
Each stage takes all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import decontamination, mixing, simhash, token_files, toxicity
from fleetlens.llm.jobs import END_ID, THRESHOLD, default_tokenizer, table
from fleetlens.llm.texts import written
from fleetlens.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, accepts."""
    model = toxicity.learned(docs, table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model, THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.without_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned to the target weights of their sources."""
    return mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token files of all documents, described one row each."""
    folder = shared_dir(spark, "tokens")
    token_files.write_token_files(docs, folder, default_tokenizer(), END_ID)
    return token_files.read_token_files(spark, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read back."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
