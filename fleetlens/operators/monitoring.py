"""Sustained-load monitoring and the snapshot-rate throttle plan.

``sustained_cpu`` evaluates, per cluster, the average over its nodes of the
latest CPU sample at each 10-second step of the last five minutes, and
takes the minimum over the steps. Each sample is expanded onto the steps it
covers (from its own time until the next sample, for at most 299 s), so
the step values come from a generator and a grouped average, with no
per-step join against the sample table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF, epoch, lit_ts
from fleetlens.schemas import K
from fleetlens.sources import clean_metric_samples, scan_settings

CPU_METRIC = "cpu_normalized"
CPU_THRESHOLD = 0.5
STEP_SECONDS = 10
WINDOW_SECONDS = 300
# A sample stays the series value for at most this many seconds.
LOOKBACK_SECONDS = 299
# Settings that cap the snapshot rates, and the floor below which only an alert is raised.
REBALANCE_RATE = "kv.snapshot_rebalance.max_rate"
RECOVERY_RATE = "kv.snapshot_recovery.max_rate"
RATE_FLOOR_MIB = 8
RECHECK_SECONDS = 300
THROTTLE_AS_OF = dt.datetime(2026, 12, 1, 2, 55, 0, tzinfo=dt.timezone.utc)

_MICROS = 1000000


def cpu_samples(samples: DataFrame) -> DataFrame:
    """Validated CPU samples (one per series and time)."""
    clean, _ = clean_metric_samples(samples.filter(F.col("metric") == CPU_METRIC))
    return clean


def _first_step(end: dt.datetime) -> int:
    """The first step of the five minutes up to ``end``, in epoch seconds."""
    return (epoch(end) - WINDOW_SECONDS) // STEP_SECONDS * STEP_SECONDS + STEP_SECONDS


def least_step_averages(samples: DataFrame, **ends: dt.datetime) -> DataFrame:
    """Per cluster and for each named end: the minimum over the five minutes up
    to it of the 10 s step averages. All of them come from one read of the samples."""
    step_us = STEP_SECONDS * _MICROS
    first_step, now = min(map(_first_step, ends.values())), max(map(epoch, ends.values()))
    earliest = dt.datetime.fromtimestamp(first_step - LOOKBACK_SECONDS, dt.timezone.utc)
    recent = cpu_samples(samples).filter((F.col("ts") >= lit_ts(earliest)) & (F.col("ts") <= lit_ts(max(ends.values()))))
    w = Window.partitionBy(*K, "node_id").orderBy("ts")
    t = F.unix_micros("ts")
    covered = (recent.withColumn("_t", t).withColumn("_next", F.lead(t).over(w))
               .withColumn("_from", F.greatest(
                   F.expr(f"CAST(CEIL(_t / {step_us}) AS BIGINT)") * step_us, F.lit(first_step * _MICROS)))
               .withColumn("_to", F.least(
                   F.col("_t") + LOOKBACK_SECONDS * _MICROS,
                   F.coalesce(F.col("_next") - 1, F.lit(now * _MICROS)),
                   F.lit(now * _MICROS))))
    steps = (covered.filter(F.col("_from") <= F.col("_to"))
             .select(*K, "node_id", "value",
                     F.explode(F.sequence(F.col("_from"),
                                          F.col("_to") - F.pmod(F.col("_to"), F.lit(step_us)),
                                          F.lit(step_us))).alias("step")))
    per_step = steps.groupBy(*K, "step").agg(F.avg("value").alias("avg_cpu"))
    return per_step.groupBy(*K).agg(*[
        F.min(F.when(F.col("step").between(_first_step(end) * _MICROS, epoch(end) * _MICROS), F.col("avg_cpu"))).alias(name)
        for name, end in ends.items()])


def _sampled_clusters(samples: DataFrame) -> DataFrame:
    """Clusters with any valid CPU sample, from the key columns alone."""
    return samples.filter((F.col("metric") == CPU_METRIC) & F.col("value").isNotNull()).select(*K).distinct()


def _exceeds(average: str, threshold: float) -> F.Column:
    return F.coalesce(F.col(average) > threshold, F.lit(False))


def sustained_cpu(samples: DataFrame, as_of=AS_OF, threshold: float = CPU_THRESHOLD) -> DataFrame:
    """Per cluster: the minimum over the last five minutes of the 10 s step averages."""
    return (_sampled_clusters(samples).join(least_step_averages(samples, min_avg_cpu=as_of), on=K, how="left")
            .select(*K, "min_avg_cpu", _exceeds("min_avg_cpu", threshold).alias("exceeded")))


def rate_throttle_plan(catalog: DataFrame, as_of=AS_OF) -> DataFrame:
    """Halve both snapshot rates, or flag a mismatch when they differ."""
    settings = scan_settings(catalog, as_of).filter(F.col("variable").isin(REBALANCE_RATE, RECOVERY_RATE))
    rates = (settings.groupBy(*K)
             .agg(F.max(F.when(F.col("variable") == REBALANCE_RATE, F.col("value_mib"))).alias("rebalance_mib"),
                  F.max(F.when(F.col("variable") == RECOVERY_RATE, F.col("value_mib"))).alias("recovery_mib"))
             .filter(F.col("rebalance_mib").isNotNull() & F.col("recovery_mib").isNotNull()))
    same = F.col("rebalance_mib") == F.col("recovery_mib")
    return rates.select(*K, "rebalance_mib", "recovery_mib",
                        F.when(same, "halve").otherwise("mismatch").alias("action"),
                        F.when(same, F.floor(F.col("rebalance_mib") / 2)).cast("bigint").alias("new_rate_mib"))


def cpu_throttle_decision(samples: DataFrame, catalog: DataFrame, as_of=THROTTLE_AS_OF,
                          recheck_seconds: int = RECHECK_SECONDS, floor_mib: float = RATE_FLOOR_MIB) -> DataFrame:
    """Throttle, alert only, or nothing, from sustained CPU now and after the recheck."""
    later = as_of + dt.timedelta(seconds=recheck_seconds)
    loads = (_sampled_clusters(samples).join(least_step_averages(samples, now=as_of, later=later), on=K, how="left")
             .select(*K, _exceeds("now", CPU_THRESHOLD).alias("exceeded"), _exceeds("later", CPU_THRESHOLD).alias("exceeded_after")))
    plan = rate_throttle_plan(catalog, as_of).select(*K, "rebalance_mib", F.col("action").alias("_plan"),
                                                     F.col("new_rate_mib").alias("_new_rate"))
    j = loads.join(plan, on=K, how="left")
    action = (F.when(~F.col("exceeded"), "none")
              .when(F.col("_plan").isNull() | (F.col("_plan") == "mismatch")
                    | (F.col("rebalance_mib") <= floor_mib), "alert")
              .otherwise("throttle"))
    j = j.withColumn("action", action)
    return j.select(*K, "exceeded", "rebalance_mib", "action",
                    F.when(F.col("action") == "throttle", F.col("_new_rate")).alias("new_rate_mib"),
                    F.when(F.col("action") == "alert", True)
                     .when(F.col("action") == "throttle", F.col("exceeded_after"))
                     .otherwise(False).alias("alert"))
