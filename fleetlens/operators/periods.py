"""Periods in which something held: range problems, late changefeeds, excluded
zones, and what ran on a cluster while it was under maintenance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF, lit_ts
from fleetlens.operators.changefeeds import RUNNING_LAG_LIMIT
from fleetlens.operators.exclusions import requested_zones
from fleetlens.operators.trends import ENDED, hour_of, maintenance_spans
from fleetlens.schemas import K

RANGE_PROBLEMS = ("unavailable", "underreplicated", "overreplicated")
# Operations that other work on the cluster gets in the way of, and jobs that do so.
DISRUPTIVE = ("repave", "upgrade", "scale_out")
BLOCKING_JOBS = ("BACKUP", "RESTORE", "SCHEMA CHANGE", "ROW LEVEL TTL")


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def range_incidents(node_status: DataFrame, as_of=AS_OF, gap_minutes: int = 5) -> DataFrame:
    """Unbroken periods in which a cluster had ranges with a problem.

    Polls are summed to one row per cluster and minute first. Bad minutes at most
    ``gap_minutes`` apart belong together, so a missed poll splits nothing.
    """
    def total(problem: str) -> Column:
        metric = F.transform("stores", lambda s: F.coalesce(F.try_element_at(s["metrics"], F.lit(f"ranges.{problem}")), F.lit(0.0)))
        return F.coalesce(F.aggregate(metric, F.lit(0.0), lambda sum_, x: sum_ + x), F.lit(0.0)).alias(problem)

    polls = (node_status.filter(F.col("observed_at") <= lit_ts(as_of))
             .select(*K, "node_id", "observed_at", F.date_trunc("minute", "observed_at").alias("minute"), *map(total, RANGE_PROBLEMS))
             .groupBy(*K, "node_id", "minute").agg(F.max(F.struct("observed_at", *RANGE_PROBLEMS)).alias("p")))
    minutes = polls.groupBy(*K, "minute").agg(*[F.sum(f"p.{p}").alias(p) for p in RANGE_PROBLEMS])
    bad = (minutes.unpivot([*K, "minute"], list(RANGE_PROBLEMS), "problem", "total").filter(F.col("total") > 0))
    in_order = Window.partitionBy(*K, "problem").orderBy("minute")
    begins = F.coalesce(seconds_between(F.lag("minute").over(in_order), F.col("minute")) > gap_minutes * 60, F.lit(True))
    return (bad.withColumn("_begins", begins.cast("int")).withColumn("_incident", F.sum("_begins").over(in_order))
            .groupBy(*K, "problem", "_incident")
            .agg(F.min("minute").alias("started_at"), F.max("minute").alias("last_bad_at"),
                 F.count("*").cast("int").alias("bad_minutes"), F.max("total").alias("peak"))
            .withColumn("ongoing", F.col("last_bad_at") >= lit_ts(as_of - dt.timedelta(minutes=gap_minutes)))
            .drop("_incident"))


def changefeed_slo(trend: DataFrame, as_of=AS_OF, max_hold_s: int = 3600) -> DataFrame:
    """How long each changefeed kept its lag within the limit, from its ``changefeed_lag_trend`` rows.

    A snapshot holds until the next one, but no longer than ``max_hold_s``. Time
    without a snapshot, and snapshots of feeds that ended or have no latency, count for neither side.
    """
    in_order = Window.partitionBy(*K, "job_id").orderBy("observed_at")
    until_next = seconds_between(F.col("observed_at"), F.coalesce(F.lead("observed_at").over(in_order), lit_ts(as_of)))
    measured = F.col("latency").isNotNull() & ~F.coalesce(F.col("status").isin(*ENDED), F.lit(False))
    held = (trend.select(*K, "job_id", "observed_at", measured.alias("measured"),
                         (measured & (F.col("latency") <= RUNNING_LAG_LIMIT)).alias("late"), until_next.alias("until_next"))
            .withColumn("held_s", F.least("until_next", F.lit(float(max_hold_s)))))
    goes_on = F.lag("late").over(in_order) & (F.lag("until_next").over(in_order) <= max_hold_s)
    runs = (held.withColumn("_begins", (F.col("late") & ~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("_run", F.when(F.col("late"), F.sum("_begins").over(in_order)))
            .groupBy(*K, "job_id", "_run")
            .agg(F.sum(F.when(F.col("measured"), F.col("held_s")).otherwise(0.0)).alias("s")))
    late = F.when(F.col("_run").isNotNull(), F.col("s"))
    return (runs.groupBy(*K, "job_id")
            .agg(F.sum("s").alias("measured_s"), F.coalesce(F.sum(late), F.lit(0.0)).alias("late_s"),
                 F.count("_run").cast("int").alias("breaches"), F.coalesce(F.max(late), F.lit(0.0)).alias("longest_breach_s"))
            .select(*K, "job_id", "measured_s", "late_s",
                    (1 - F.try_divide("late_s", "measured_s")).alias("within_share"), "breaches", "longest_breach_s"))


def exclusion_periods(requests: DataFrame, as_of=AS_OF) -> DataFrame:
    """When each zone was excluded from node discovery, and by whom.

    Each accepted request replaces its cluster's whole set of zones.
    """
    accepted = (requested_zones(requests.filter(F.col("requested_at") <= lit_ts(as_of))).filter(~F.col("rejected"))
                .groupBy(*K, "requested_at").agg(F.max(F.struct("request_id", "requested_by", "_azs")).alias("r")))
    before = F.coalesce(F.lag("r._azs").over(Window.partitionBy(*K).orderBy("requested_at")), F.array().cast("array<string>"))
    changes = accepted.withColumn("_before", before).select(
        *K, "requested_at", "r.requested_by",
        F.explode(F.concat(F.transform(F.array_except("r._azs", "_before"), lambda z: F.struct(z.alias("zone"), F.lit(True).alias("starts"))),
                           F.transform(F.array_except("_before", "r._azs"), lambda z: F.struct(z.alias("zone"), F.lit(False).alias("starts"))))).alias("c"))
    # starts and ends of a zone take turns
    ended = F.lead("requested_at").over(Window.partitionBy(*K, "zone").orderBy("requested_at"))
    return (changes.select(*K, "c.*", "requested_at", "requested_by").withColumn("ended_at", ended).filter("starts")
            .select(*K, "zone", F.col("requested_at").alias("started_at"), "ended_at", F.col("requested_by").alias("excluded_by"),
                    (seconds_between(F.col("requested_at"), F.coalesce("ended_at", lit_ts(as_of))) / 3600).alias("hours")))


def maintenance_conflicts(maintenance_runs: DataFrame, job_status: DataFrame, as_of=AS_OF) -> DataFrame:
    """Blocking jobs and other disruptive runs on a cluster during each disruptive run.

    Runs are spread over the hours they touch and meet only what those hours hold.
    """
    start, end = F.col("started_at"), F.col("_end")
    spans = (maintenance_spans(maintenance_runs).filter(F.col("operation_type").isin(*DISRUPTIVE))
             .select("run_id", *K, "operation_type", "started_at", F.coalesce("ended_at", lit_ts(as_of)).alias("_end"))
             .filter(start < end).withColumn("_hour", F.explode(F.sequence(hour_of(start), hour_of(end)))))
    polls = (job_status.filter(F.col("job_type").isin(*BLOCKING_JOBS) & (F.col("status") == "running"))
             .select(*K, "job_id", "job_type", "observed_at", hour_of(F.col("observed_at")).alias("_hour")))
    jobs = (spans.join(polls, on=[*K, "_hour"]).filter((F.col("observed_at") >= start) & (F.col("observed_at") < end))
            .groupBy("run_id", *K, F.lit("job").alias("kind"), F.col("job_id").cast("string").alias("subject"))
            .agg(F.max("job_type").alias("detail"), F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen")))
    others = spans.select(*K, "_hour", F.col("run_id").alias("subject"), F.col("operation_type").alias("detail"),
                          F.col("started_at").alias("_start2"), F.col("_end").alias("_end2"))
    first, last = F.greatest(start, F.col("_start2")), F.least(end, F.col("_end2"))
    # two runs meet in every hour they share; the hour of the later start stands for all
    runs = (spans.join(others, on=[*K, "_hour"])
            .filter((F.col("run_id") != F.col("subject")) & (first < last) & (F.col("_hour") == hour_of(first)))
            .select("run_id", *K, F.lit("run").alias("kind"), "subject", "detail", first.alias("first_seen"), last.alias("last_seen")))
    return jobs.unionByName(runs)
