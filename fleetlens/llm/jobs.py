"""One job per operator over the tables of a folder.

Classifiers and language models learn from one part of the documents, chosen by
a checksum of doc_id, and score all of them; ``held_out`` marks the other part.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.llm import chat, class_lm, decontamination, language, mixing, neighbours, phrases, quality, repeats, simhash, token_files, toxicity
from fleetlens.llm.texts import written
from fleetlens.session import shared_dir

#: From this probability on a document counts as having the label.
THRESHOLD = 0.3
END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _in_part(parts: int, part: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), _in_part(5, 0)
    model = quality.learned(docs.where(~held_out), table(spark, data_dir, "labels"))
    return quality.scored(docs, model).select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under the class-based language model."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), _in_part(7, 2)
    model = class_lm.learned(docs.where(~held_out).select("text"))
    return class_lm.scored(docs, model).select("row.doc_id", *class_lm.SCORES).select(
        "doc_id", held_out.alias("held_out"), *class_lm.SCORES)


def text_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, and the number and places of toxic words in it."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), _in_part(4, 2)
    model = toxicity.learned(docs.where(~held_out), table(spark, data_dir, "labels"))
    return toxicity.tagged(docs, model).select("row.doc_id", "score", "spans").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("spans").alias("n_toxic_words"), "spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.planned(docs).select("row.doc_id", "size", "source_size", "target",
                                       (F.col("copies") * F.col("size")).alias("taken"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and describe what the files hold."""
    folder = shared_dir(spark, "tokens")
    token_files.write_token_files(table(spark, data_dir, "documents"), folder, tokenizer or default_tokenizer(), END_ID)
    return token_files.read_token_files(spark, folder)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they are from."""
    found = decontamination.marked(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text", "lang"), _in_part(5, 0)
    profiles = language.prototypes(docs.where(~held_out))
    return language.identified(docs.select("doc_id", "text"), profiles).select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier ones hold."""
    return repeats.without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that stand out most."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def chat_windows(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write training windows of all conversations and describe what they hold."""
    return chat.read_back(written(chat.windows(conversations, tokenizer or default_tokenizer()), "chat"))
