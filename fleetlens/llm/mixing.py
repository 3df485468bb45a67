"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlens.llm.texts import WORD, written

WEIGHTS = (5, 2, 1)
#: Words that the mix holds, as a share of all words.
SHARE = 1.5
#: Times that a source, and so any document, is taken at most.
MOST = 2.0
SEED = 17


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code-point order, null last, carry ``weights`` in turn and share
    ``share`` times all words in that proportion. A target stops at ``most``
    times its source's size; what is cut off goes to the others by weight.
    Sorted by the level at which each source is full, the common level is the
    highest that any prefix of full sources leaves to the rest. The windows
    run over one row per source, after the words are summed.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(turn, (F.row_number().over(by_name) - 1) % len(weights) + 1))
               .withColumn("full", most * F.col("source_size")))
    by_level = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("full").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - before) / left
    return sources.withColumn("level", level).select(
        "source", "source_size",
        F.least("full", F.col("weight") * F.max("level").over(everything)).alias("target"))


def planned(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
            most: float = MOST, seed: int = SEED) -> DataFrame:
    """Each row of ``docs`` (as ``row``) with its size in words, its source's
    size and target, and the number of copies that the mix takes.

    A document is taken floor(rate) times, rate being target over size of its
    source, and once more if a number drawn from a seeded hash of its id and
    text is below the fraction. A rerun draws the same; null texts count as
    empty; equal rows are drawn alike.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col("source").alias("source"), word_count(F.col("text")).alias("size"))
    targets = written(source_targets(packed.select("source", "size"), weights, share, most), "sources")
    targets = targets.withColumnRenamed("source", "named")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(rate) + F.when(drawn < rate - F.floor(rate), 1).otherwise(0)
    return (packed.join(targets, F.col("source").eqNullSafe(F.col("named")))
            .select("row", "size", "source_size", "target", copies.cast("int").alias("copies")))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
          most: float = MOST, seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each repeated as often as the mix takes it."""
    return (planned(docs, weights, share, most, seed)
            .select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*"))
