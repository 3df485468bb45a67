"""Trends over polled histories: changefeeds falling behind, disks filling up,
and how maintenance runs affect their clusters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF, epoch, epoch_seconds_half_up, lit_ts, nanos_to_seconds_half_up
from fleetlens.operators.changefeeds import RUNNING_LAG_LIMIT
from fleetlens.schemas import K
from fleetlens.sources import clean_metric_samples
from fleetlens.sources.status import SERIES

# Start of the changefeed history that is followed by default.
HISTORY_START = dt.datetime(2026, 11, 30, tzinfo=dt.timezone.utc)
# Changefeeds in these states have ended and cannot fall behind.
ENDED = ("succeeded", "failed", "canceled")
# Disk growth per hour up to which a disk counts as flat.
FLAT_GROWTH = 0.000001
# Time before a maintenance run that it is compared with, in seconds.
BEFORE_S = 1800


def latency_at_observation() -> Column:
    """Seconds from ``observed_at`` to the high-water mark: negative when behind."""
    return nanos_to_seconds_half_up(F.col("high_water_timestamp")) - epoch_seconds_half_up(F.col("observed_at"))


def changefeed_lag_trend(job_status: DataFrame, changefeed_history: DataFrame, window_start=HISTORY_START,
                         as_of=AS_OF, min_growing: int = 2) -> DataFrame:
    """Each changefeed's latency at every snapshot, and whether it is falling behind.

    A feed falls behind when its lag grew over ``min_growing`` snapshots in a
    row and has not crossed the limit for running feeds yet. The windows span
    one job's snapshots.
    """
    columns = [*K, "job_id", "observed_at", "status", "high_water_timestamp"]
    snapshots = job_status.filter((F.col("job_type") == "CHANGEFEED") & F.col("poll_goal").isNull()).select(*columns)
    once = (snapshots.unionByName(changefeed_history.select(*columns))
            .filter(F.col("observed_at").between(lit_ts(window_start), lit_ts(as_of)))
            .groupBy(*K, "job_id", "observed_at")
            .agg(F.max(F.struct("high_water_timestamp", "status")).alias("s"))
            .select(*K, "job_id", "observed_at", "s.*"))
    in_order = Window.partitionBy(*K, "job_id").orderBy("observed_at")
    latency = F.col("latency")
    followed = (once.withColumn("latency", latency_at_observation())
                .withColumn("growing", F.coalesce(latency < F.lag("latency").over(in_order), F.lit(False)))
                .withColumn("place", F.row_number().over(in_order)))
    steady = F.max(F.when(~F.col("growing"), F.col("place"))).over(in_order)
    followed = followed.withColumn("growing_snapshots", F.col("place") - steady)
    behind = ((F.col("growing_snapshots") >= min_growing) & (latency > RUNNING_LAG_LIMIT)
              & ~F.col("status").isin(*ENDED))
    return followed.select(*K, "job_id", "observed_at", "status", "latency", "growing", "growing_snapshots",
                           F.coalesce(behind, F.lit(False)).alias("falling_behind"))


def disk_full_forecast(samples: DataFrame, as_of=AS_OF, window_hours: float = 3, limit: float = 0.8) -> DataFrame:
    """Hours until each node's disk usage reaches ``limit``, by a least-squares line.

    Time is counted in hours from ``as_of``, so the line's intercept is the
    usage now. Flat and shrinking disks have no time left to tell.
    """
    since = as_of - dt.timedelta(hours=window_hours)
    # both filters are on parts of the sample key, so they may run before repeats are dropped
    recent = samples.filter((F.col("metric") == "disk_used_ratio") & F.col("ts").between(lit_ts(since), lit_ts(as_of)))
    clean, _ = clean_metric_samples(recent)
    hours = (F.unix_micros("ts") - F.lit(epoch(as_of) * 1_000_000)) / F.lit(3_600_000_000.0)
    line = (clean.withColumn("hours", hours).groupBy(*K, "node_id")
            .agg(F.coalesce(F.regr_intercept("value", "hours"), F.avg("value")).alias("used_now"),
                 F.regr_slope("value", "hours").alias("growth_per_hour")))
    left = (F.when(F.col("used_now") >= limit, 0.0)
            .when(F.col("growth_per_hour") > FLAT_GROWTH, (limit - F.col("used_now")) / F.col("growth_per_hour")))
    return line.select(*K, "node_id", "used_now", "growth_per_hour", left.alias("hours_left"))


def hour_of(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / 3600)


def capacity_review(samples: DataFrame, as_of=AS_OF, window_hours: float = 3, target: float = 0.5) -> DataFrame:
    """Whether each cluster has more or fewer nodes than its peak CPU load needs, in steps of three.

    A cluster's load is the sum of its nodes' mean values in a five-minute
    window. Means are summed as decimals, so that equal loads tie whatever the order of rows.
    """
    since = as_of - dt.timedelta(hours=window_hours)
    recent = samples.filter((F.col("metric") == "cpu_normalized") & (F.col("ts") >= lit_ts(since)) & (F.col("ts") < lit_ts(as_of)))
    clean, _ = clean_metric_samples(recent, F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 300) * 300))
    loads = (clean.groupBy(*SERIES, F.col("period").alias("at")).agg(F.avg("value").alias("mean"))
             .groupBy(*K, "at").agg(F.sum(F.col("mean").try_cast("decimal(28,12)")).cast("double").alias("load"), F.count("*").alias("n")))
    peak = (loads.groupBy(*K)
            .agg(F.max(F.struct("load", (-F.unix_seconds("at")).alias("earliest"))).alias("p"), F.max_by("n", "at").cast("int").alias("nodes"))
            .select(*K, "nodes", F.col("p.load").alias("peak_load"), F.timestamp_seconds(-F.col("p.earliest")).alias("peak_at")))
    needed = F.greatest(F.lit(3), F.ceil(F.coalesce("peak_load", F.lit(0.0)) / (3 * target)) * 3).cast("int")
    return peak.withColumn("needed", needed).withColumn("change", F.col("needed") - F.col("nodes"))


def maintenance_spans(maintenance_runs: DataFrame) -> DataFrame:
    """Each maintenance run with its last status, its start, and its end unless it is still running."""
    return (maintenance_runs.groupBy("run_id", *K)
            .agg(F.max(F.struct("updated_at", "status", "operation_type")).alias("last"), F.min("created_at").alias("started_at"))
            .select("run_id", *K, "last.operation_type", "last.status", "started_at",
                    F.when(F.col("last.status") != "running", F.col("last.updated_at")).alias("ended_at")))


def maintenance_impact(maintenance_runs: DataFrame, samples: DataFrame, job_status: DataFrame, as_of=AS_OF) -> DataFrame:
    """Mean CPU and worst changefeed latency of a cluster during each maintenance
    run and in the half hour before it.

    Samples are first reduced to one row per cluster and time. Runs are spread
    over the hours they touch, so they meet the samples of those hours only.
    """
    runs = maintenance_spans(maintenance_runs)
    start, end = F.col("started_at"), F.coalesce("ended_at", lit_ts(as_of))
    begin = start - F.make_dt_interval(secs=F.lit(BEFORE_S))
    hours = F.sequence(hour_of(begin), hour_of(F.greatest(start, end)))
    spans = runs.select("run_id", *K, start, begin.alias("begin"), end.alias("end"), F.explode(hours).alias("hour"))

    clean, _ = clean_metric_samples(samples.filter(F.col("metric") == "cpu_normalized"))
    cpu = clean.groupBy(*K, F.col("ts").alias("at")).agg(F.sum("value").alias("total"), F.count("*").alias("n"))
    feeds = job_status.filter((F.col("job_type") == "CHANGEFEED") & (F.col("status") == "running"))
    lag = feeds.groupBy(*K, F.col("observed_at").alias("at")).agg(F.min(latency_at_observation()).alias("latency"))
    points = cpu.unionByName(lag, allowMissingColumns=True).withColumn("hour", hour_of(F.col("at")))

    at = F.col("at")
    periods = {"before": (at >= F.col("begin")) & (at < start), "during": (at >= start) & (at < F.col("end"))}
    measured = (spans.join(points, on=[*K, "hour"]).groupBy("run_id", *K)
                .agg(*[F.try_divide(F.sum(F.when(held, F.col("total"))), F.sum(F.when(held, F.col("n")))).alias(f"cpu_{name}")
                       for name, held in periods.items()],
                     *[F.min(F.when(held, F.col("latency"))).alias(f"latency_{name}") for name, held in periods.items()]))
    return runs.join(measured, on=["run_id", *K], how="left").select(
        "run_id", *K, "operation_type", "status", "started_at", "ended_at",
        "cpu_before", "cpu_during", "latency_before", "latency_during")
