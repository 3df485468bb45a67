"""Filling gaps in the metric feed from stored answers of the metric server."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.schemas import K
from fleetlens.sources.documents import response_samples
from fleetlens.sources.status import SERIES


def missing_samples(candidates: DataFrame, samples: DataFrame, gap_s: int = 60) -> DataFrame:
    """The candidates, each once, with no sample of their series less than ``gap_s`` seconds away.

    The feed is reduced to the first and last sample of each series in steps of
    ``gap_s``. A candidate needs only its own step and the two beside it.
    """
    micros = gap_s * 1_000_000

    def step(ts: Column) -> Column:
        return F.floor(F.unix_micros(ts) / micros)

    held = (samples.filter("value is not null").groupBy(*SERIES, step(F.col("ts")).alias("_step"))
            .agg(F.min(F.unix_micros("ts")).alias("_first"), F.max(F.unix_micros("ts")).alias("_last")))
    at = F.unix_micros("ts")
    near = F.least(F.abs(at - F.col("_first")), F.abs(at - F.col("_last"))) < micros
    beside = F.explode(F.array(*[step(F.col("ts")) + i for i in (-1, 0, 1)]))
    return (candidates.withColumn("_step", beside).join(held, on=[*SERIES, "_step"], how="left")
            .groupBy(*candidates.columns).agg(F.max(near).alias("_near")).filter(~F.coalesce("_near", F.lit(False)))
            .select(*candidates.columns))


def metric_backfill(responses: DataFrame, samples: DataFrame, gap_s: int = 60) -> tuple[DataFrame, DataFrame]:
    """Samples to add to the feed, and the rejected responses and elements with a reason.

    Where several responses hold a sample of one series and time, the last one asked for counts.
    """
    found, rejects = response_samples(responses)
    once = (found.groupBy(*SERIES, "ts").agg(F.max(F.struct("requested_at", "response_id", "value")).alias("r"))
            .select(*SERIES, "ts", "r.value", "r.response_id"))
    return missing_samples(once, samples, gap_s).select(*K, "node_id", "metric", "ts", "value", "response_id"), rejects
