"""The event log of maintenance runs: starts, status updates and observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF
from fleetlens.functions.reuse import computed_once
from fleetlens.operators.changefeeds import job_transitions
from fleetlens.operators.fleet import latest_repaves, replacement_nodes
from fleetlens.operators.repave import connection_drain, hydration_progress
from fleetlens.schemas import K
from fleetlens.sinks.store import append_new_keys
from fleetlens.sources import FleetTables

EVENT_KEY = ["run_id", *K, "event_time", "event", "subject"]


def workflow_events(t: FleetTables, as_of=AS_OF) -> DataFrame:
    """One row per event of a run on a cluster; copies of a row are one event."""
    runs = t.maintenance_runs
    nothing = F.lit("").alias("subject")
    started = (runs.groupBy("run_id", *K).agg(F.min("created_at").alias("event_time"))
               .select("run_id", *K, "event_time", F.lit("started").alias("event"), nothing))
    updated = runs.filter("updated_at is not null").select("run_id", *K, F.col("updated_at").alias("event_time"),
                                                          F.col("status").alias("event"), nothing)
    t0 = runs.groupBy(F.col("run_id").alias("workflow_id")).agg(F.unix_micros(F.min("created_at")).alias("t0"))
    moved = job_transitions(t.job_status, runs).join(t0, on="workflow_id").select(
        F.col("workflow_id").alias("run_id"), *K,
        F.timestamp_micros(F.col("t0") + F.round(F.col("elapsed_s") * 1e6).cast("bigint")).alias("event_time"),
        F.concat_ws(" ", "goal", "outcome").alias("event"), F.col("job_id").cast("string").alias("subject"))
    generations = computed_once(replacement_nodes(runs, t.instances, t.node_status, as_of))
    outcomes = [plan(generations, t.node_status, as_of).select(*K, F.col("poll_minute").alias("event_time"),
                                                              F.concat(F.lit(f"{name} "), "outcome").alias("event"))
                for name, plan in (("drain", connection_drain), ("hydration", hydration_progress))]
    observed = (outcomes[0].unionByName(outcomes[1]).join(latest_repaves(runs).select(*K, "run_id"), on=K)
                .select("run_id", *K, "event_time", "event", nothing))
    kinds = runs.groupBy("run_id").agg(F.max(F.struct("updated_at", "status", "operation_type")).alias("r"))
    events = started.unionByName(updated).unionByName(moved).unionByName(observed).distinct()
    return (events.join(kinds, on="run_id", how="left")
            .select("run_id", *K, "r.operation_type", "event_time", "event", "subject"))


def log_events(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Append the events that the table at ``path`` doesn't hold yet and return the whole table."""
    append_new_keys(spark, events, path, EVENT_KEY)
    return spark.read.schema(events.schema).parquet(path)
