"""The node-replacement (repave) steps as plan tables for every cluster under
repave: pre-check, capacity change, cut-over and retirement.

Each step joins per-cluster plans on ``K``; it emits what to do and
touches no host, group, balancer or job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF
from fleetlens.functions.reuse import computed_once
from fleetlens.schemas import K
from fleetlens.sinks.store import upsert_version
from fleetlens.sources import FleetTables, cluster_members, scoped_tables
from fleetlens.operators import changefeeds as cf
from fleetlens.operators import repave as rp
from fleetlens.operators.alerts import DEFAULT_KINDS, mute_rule_plan
from fleetlens.operators.fleet import (
    latest_repaves,
    live_instances,
    old_instances,
    replacement_nodes,
    repaves_in_progress,
)


def _empty_str():
    return F.array().cast("array<string>")


def instance_snapshot(maintenance_runs: DataFrame, groups: DataFrame) -> DataFrame:
    """The saved old-instance sets after replacing those of clusters under repave.

    Clusters under repave take their current member set (sorted); every
    other cluster keeps its saved array. An empty array stays empty.
    """
    saved = latest_repaves(maintenance_runs).select(
        *K, F.coalesce(F.col("old_instance_ids"), _empty_str()).alias("instance_ids"))
    running = repaves_in_progress(maintenance_runs).select(*K)
    members = (cluster_members(groups).join(running, on=K, how="left_semi")
               .groupBy(*K).agg(F.array_sort(F.collect_list("instance_id")).alias("instance_ids")))
    source = (running.join(members, on=K, how="left")
              .select(*K, F.coalesce(F.col("instance_ids"), _empty_str()).alias("instance_ids"),
                      F.lit("members").alias("origin")))
    kept = saved.join(running, on=K, how="left_anti").withColumn("origin", F.lit("saved"))
    return source.unionByName(kept)


def changefeed_snapshot(maintenance_runs: DataFrame, job_status: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """One saved row per (workflow, job); a repeated save keeps the last values.

    With ``runs`` (``K, run_id``) only those are looked at.
    """
    rows = cf.changefeed_start_snapshot(maintenance_runs, job_status, runs)
    cols = [c for c in rows.columns if c not in ("workflow_id", "job_id")]
    return (rows.groupBy("workflow_id", "job_id").agg(F.max(F.struct(*cols)).alias("r"))
            .select("workflow_id", *[F.col(f"r.{c}").alias(c) for c in K], "job_id",
                    *[F.col(f"r.{c}").alias(c) for c in cols if c not in K]))


def under_repave(t: FleetTables) -> FleetTables:
    """The tables with node and job status cut to the clusters under repave."""
    return scoped_tables(t, repaves_in_progress(t.maintenance_runs))


def repave_precheck(t: FleetTables, out_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Gate every cluster under repave; save feeds for ready ones; persist the old set; plan mutes."""
    t = under_repave(t)
    runs = repaves_in_progress(t.maintenance_runs).select(*K, "run_id")
    gate = rp.preflight_gate(runs.select(*K), t.job_status, t.scaling_groups, t.node_status, as_of)
    blockers = F.array_sort(F.filter(F.array(*[F.when(F.col(f), F.lit(f)) for f in rp.PREFLIGHT_FLAGS]),
                                     lambda x: x.isNotNull()))
    gate = gate.select(*K, "ready", blockers.alias("blockers"))
    ready_runs = runs.join(gate.filter("ready").select(*K), on=K, how="left_semi")
    feeds = changefeed_snapshot(t.maintenance_runs, t.job_status, ready_runs)
    snapshot = instance_snapshot(t.maintenance_runs, t.scaling_groups)
    if out_dir:
        feeds = upsert_version(t.spark, feeds, f"{out_dir}/changefeed_job_details", ["workflow_id", "job_id"])
        snapshot = upsert_version(t.spark, snapshot, f"{out_dir}/clusters_info", K)
    saved = feeds.groupBy("workflow_id").agg(F.count("*").alias("n_feeds")).withColumnRenamed("workflow_id", "run_id")
    slugs = (mute_rule_plan(t.maintenance_runs, DEFAULT_KINDS, as_of).groupBy(*K)
             .agg(F.array_sort(F.collect_list("slug")).alias("mute_slugs")))
    j = (runs.join(gate, on=K, how="left").join(saved, on="run_id", how="left")
         .join(snapshot.select(*K, "instance_ids"), on=K, how="left").join(slugs, on=K, how="left"))
    return j.select(*K, "run_id", "ready", "blockers",
                    F.when(F.col("ready"), F.coalesce(F.col("n_feeds"), F.lit(0))).otherwise(0)
                    .cast("int").alias("saved_feeds"),
                    F.coalesce(F.size("instance_ids"), F.lit(0)).cast("int").alias("old_instance_count"),
                    F.coalesce(F.col("mute_slugs"), _empty_str()).alias("mute_slugs"))


def repave_capacity_change(t: FleetTables, as_of=AS_OF) -> DataFrame:
    """Grow-or-shrink plan with removals, readiness, hydration and zone balance."""
    t = under_repave(t)
    plan = rp.capacity_plan(t.maintenance_runs, t.scaling_groups, t.node_status, as_of).checkpoint(eager=True)
    removals = (rp.scale_in_selection(plan, t.scaling_groups, t.instances).groupBy(*K)
                .agg(F.array_sort(F.collect_list("instance_id")).alias("_ids")))
    ready = rp.scale_out_readiness(t.maintenance_runs, t.scaling_groups).select(*K, "ready")
    generations = computed_once(replacement_nodes(t.maintenance_runs, t.instances, t.node_status, as_of))
    hydration = rp.hydration_progress(generations, t.node_status, as_of).select(*K, F.col("outcome").alias("hydration"))
    balanced = (rp.group_az_distribution(t.scaling_groups).groupBy(*K)
                .agg(F.bool_and("balanced").alias("balanced")))
    j = (plan.join(removals, on=K, how="left").join(ready, on=K, how="left")
         .join(hydration, on=K, how="left").join(balanced, on=K, how="left"))
    return j.select(*K, "action", "delta", "waves",
                    F.when(F.col("action") == "scale_in", F.coalesce(F.col("_ids"), _empty_str()))
                    .otherwise(_empty_str()).alias("scale_in_ids"),
                    "ready", "hydration", F.coalesce(F.col("balanced"), F.lit(False)).alias("balanced"))


def coordinator_moves(t: FleetTables, as_of=AS_OF, generations: DataFrame | None = None) -> DataFrame:
    """Coordinator targets for the movable changefeeds of clusters under repave."""
    if generations is None:
        generations = replacement_nodes(t.maintenance_runs, t.instances, t.node_status, as_of)
    moves = cf.changefeed_action_plan(t.maintenance_runs, t.job_status, "move", as_of)
    return cf.coordinator_plan(moves, generations)


def repave_cutover(t: FleetTables, as_of=AS_OF) -> DataFrame:
    """Standby batches, balancer refresh, cron copies and coordinator moves, as one plan."""
    t = under_repave(t)
    cols = K + ["kind", "subject", "items"]
    standby = rp.member_batches(t.maintenance_runs, t.scaling_groups, "standby").select(
        *K, F.lit("standby").alias("kind"), F.col("batch").cast("string").alias("subject"),
        F.col("instance_ids").alias("items"))
    balancer = rp.lb_refresh_plan(t.maintenance_runs, t.scaling_groups).select(
        *K, F.lit("balancer").alias("kind"), F.col("action").alias("subject"), F.array("instance_id").alias("items"))
    generations = computed_once(replacement_nodes(t.maintenance_runs, t.instances, t.node_status, as_of))
    cron = rp.cron_merge_plan(generations, t.text_captures).select(
        *K, F.lit("cron").alias("kind"), F.col("kind").alias("subject"), F.array("item").alias("items"))
    coord = coordinator_moves(t, as_of, generations).select(
        *K, F.lit("coordinator").alias("kind"), F.col("job_id").cast("string").alias("subject"),
        F.when(F.col("target_node").isNull(), _empty_str())
         .otherwise(F.array(F.col("target_node").cast("string"))).alias("items"))
    return standby.select(*cols).unionByName(balancer.select(*cols)).unionByName(cron.select(*cols)) \
        .unionByName(coord.select(*cols))


def repave_retire(t: FleetTables, as_of=AS_OF) -> DataFrame:
    """Drain outcome, decommission batches, drift gate and instances to terminate."""
    t = under_repave(t)
    runs = repaves_in_progress(t.maintenance_runs)
    generations = computed_once(replacement_nodes(t.maintenance_runs, t.instances, t.node_status, as_of))
    drain = rp.connection_drain(generations, t.node_status, as_of).select(*K, F.col("outcome").alias("drain_outcome"))
    batches = (rp.decommission_batches(generations, t.node_status, as_of).groupBy(*K)
               .agg(F.count("*").alias("batch_count"), F.bool_or("blocked").alias("blocked")))
    saved = changefeed_snapshot(t.maintenance_runs, t.job_status, runs)
    drift = (cf.changefeed_drift(saved, t.job_status, as_of).select("workflow_id", *K, "gate").distinct()
             .withColumnRenamed("workflow_id", "run_id").withColumnRenamed("gate", "drift_gate"))
    live = live_instances(t.instances).select(*K, "instance_id")
    terminate = (old_instances(runs).join(live, on=K + ["instance_id"], how="left_semi")
                 .groupBy(*K).agg(F.array_sort(F.collect_list("instance_id")).alias("_term")))
    j = (runs.select(*K, "run_id").join(drain, on=K, how="left").join(batches, on=K, how="left")
         .join(drift, on=K + ["run_id"], how="left").join(terminate, on=K, how="left"))
    return j.select(*K, "drain_outcome", F.coalesce(F.col("batch_count"), F.lit(0)).cast("int").alias("batch_count"),
                    F.coalesce(F.col("blocked"), F.lit(False)).alias("blocked"), "drift_gate",
                    F.coalesce(F.col("_term"), _empty_str()).alias("terminate_ids"))
