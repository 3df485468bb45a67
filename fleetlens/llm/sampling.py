"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of about ``rows`` labelled documents at most, half of each
    class where there are enough, chosen by a hash of their ids.

    Documents without a label and labels without a document take no part; a
    document with contradicting labels counts once with the larger one.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    found = docs.select("doc_id").join(known, "doc_id").groupBy("label").count().collect()
    scale = 1 << 40
    shares = {r["label"]: min(scale, scale * rows // (2 * r["count"])) for r in found}
    limit = F.lit(0)
    for value, share in shares.items():
        limit = F.when(F.col("label") == value, share).otherwise(limit)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < limit)
    # the chosen ids are about ``rows`` whatever the input, so they go to the texts, not the texts to them
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
