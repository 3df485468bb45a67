"""Jobs and changefeeds: recent jobs, lag metrics, verdicts, start-of-repave
snapshots, drift, repave action plans, coordinator moves and the outcome of
pause/resume requests.

Lag is measured against an explicit ``as_of`` (never the wall clock), and
is negative by construction: ``latency = round(high_water / 1e9) - now``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF, epoch, epoch_seconds_half_up, lit_ts, nanos_to_seconds_half_up
from fleetlens.functions.ranking import rank_within
from fleetlens.schemas import K
from fleetlens.sources import job_snapshot_as_of, jobs_as_of_each
from fleetlens.operators.fleet import repaves_in_progress

# Job types a health or repave check looks at by default.
DEFAULT_JOB_TYPES = ("CHANGEFEED", "BACKUP", "RESTORE", "SCHEMA CHANGE", "ROW LEVEL TTL")
# Automatic job types that are never reported.
AUTOMATIC_JOB_TYPES = ("AUTO CREATE STATS", "AUTO SCHEMA TELEMETRY",
                       "AUTO SPAN CONFIG RECONCILIATION", "AUTO SQL STATS COMPACTION")
# Finished jobs older than this are no longer recent.
RECENT_WINDOW = dt.timedelta(hours=12)
# The exact option text of a changefeed that only runs its initial scan.
INITIAL_SCAN_ONLY = "initial_scan = 'only'"
# Lag limits in seconds: running feeds, paused feeds; age limit of failed feeds.
RUNNING_LAG_LIMIT = -1800
PAUSED_LAG_LIMIT = -300
FAILED_AGE_LIMIT = 259200
# Time allowed for a pause or resume request to take effect, in seconds.
TRANSITION_TIMEOUT_S = 300


# What is told about a recent job, beside its key.
RECENT_JOB_COLUMNS = ("job_type", "status", "running_status", "error", "description", "finished",
                      "high_water_timestamp", "coordinator_id")


def recent_jobs(job_status: DataFrame, as_of=AS_OF, types=DEFAULT_JOB_TYPES, fields=RECENT_JOB_COLUMNS) -> DataFrame:
    """Jobs of ``types`` that are unfinished or finished less than 12 h before ``as_of``.

    ``job_type``, ``status`` and ``finished`` come along whatever ``fields`` names.
    """
    columns = [c for c in RECENT_JOB_COLUMNS if c in ("job_type", "status", "finished", *fields)]
    snap = job_snapshot_as_of(job_status, as_of, columns)
    cutoff = lit_ts(as_of) - F.expr(f"INTERVAL {int(RECENT_WINDOW.total_seconds())} SECONDS")
    keep = (F.col("job_type").isin(list(types)) & ~F.col("job_type").isin(list(AUTOMATIC_JOB_TYPES))
            & (F.col("finished").isNull() | (F.col("finished") > cutoff)))
    return snap.filter(keep).select(*K, "job_id", *columns)


def _initial_scan_only(description) -> F.Column:
    return F.coalesce(description.contains(INITIAL_SCAN_ONLY), F.lit(False))


def changefeed_metrics(job_status: DataFrame, as_of=AS_OF, texts: bool = True) -> DataFrame:
    """Lag, finish age and initial-scan flag of each recent changefeed.

    Without ``texts``, error and description are left out, and of each
    description only the initial-scan option is read on.
    """
    now = F.lit(epoch(as_of)).cast("bigint")
    shown, fields = ["error", "description"], RECENT_JOB_COLUMNS
    if not texts:
        option = F.when(F.col("description").contains(INITIAL_SCAN_ONLY), INITIAL_SCAN_ONLY)
        job_status = job_status.withColumn("description", option)
        shown, fields = [], ["running_status", "description", "high_water_timestamp"]
    feeds = recent_jobs(job_status, as_of, fields=fields).filter(F.col("job_type") == "CHANGEFEED")
    return feeds.select(
        *K, "job_id", "status", "running_status", *shown,
        (nanos_to_seconds_half_up(F.col("high_water_timestamp")) - now).alias("latency"),
        (epoch_seconds_half_up(F.col("finished")) - now).alias("finished_ago_seconds"),
        _initial_scan_only(F.col("description")).alias("is_initial_scan_only"),
    )


def changefeed_verdicts(metrics: DataFrame) -> DataFrame:
    """First matching rule of nine; comparisons with NULL never match."""
    s, lat, init = F.col("status"), F.col("latency"), F.col("is_initial_scan_only")
    rules = [
        (s.isin("succeeded", "canceled"), "PASS"),
        ((s == "running") & (lat > RUNNING_LAG_LIMIT), "PASS"),
        ((s == "running") & (lat <= RUNNING_LAG_LIMIT) & init, "WARN"),
        ((s == "running") & (lat <= RUNNING_LAG_LIMIT), "FAIL"),
        ((s == "running") & lat.isNull() & ~init, "FAIL"),
        ((s == "paused") & (lat < PAUSED_LAG_LIMIT), "FAIL"),
        ((s == "failed") & (F.col("finished_ago_seconds") > FAILED_AGE_LIMIT), "FAIL"),
        ((s == "running") & F.col("running_status").contains("retryable error")
         & (lat.isNull() | (lat < PAUSED_LAG_LIMIT)), "FAIL"),
    ]
    rule = F.when(rules[0][0], 1)
    verdict = F.when(rules[0][0], rules[0][1])
    for i, (cond, v) in enumerate(rules[1:], start=2):
        rule = rule.when(cond, i)
        verdict = verdict.when(cond, v)
    return metrics.select(*K, "job_id", "status", "latency",
                          rule.otherwise(9).cast("int").alias("rule"),
                          verdict.otherwise("ELSE").alias("verdict"))


def repave_workflow_starts(maintenance_runs: DataFrame) -> DataFrame:
    """Every repave run with its start time: ``workflow_id, K, t``."""
    return (maintenance_runs.filter(F.col("operation_type") == "repave")
            .groupBy("run_id")
            .agg(F.min(F.struct("created_at", *K)).alias("s"))
            .select(F.col("run_id").alias("workflow_id"),
                    *[F.col(f"s.{k}").alias(k) for k in K], F.col("s.created_at").alias("t")))


def changefeed_start_snapshot(maintenance_runs: DataFrame, job_status: DataFrame,
                              runs: DataFrame | None = None) -> DataFrame:
    """Changefeeds of each repave run (of those in ``runs``, if given) as of its start, ready to be saved.

    Each run is paired only with its own cluster's jobs (a join on ``K``),
    and each job's state at the run start is a grouped ``max`` per run and
    job rather than a window over the cluster.
    """
    starts = repave_workflow_starts(maintenance_runs)
    if runs is not None:
        starts = starts.join(runs.select(F.col("run_id").alias("workflow_id"), *K), on=["workflow_id", *K], how="left_semi")
    points = starts.select(*K, F.col("workflow_id").alias("point_id"), "t")
    jobs = jobs_as_of_each(job_status, points).drop("workflow_id").withColumnRenamed("point_id", "workflow_id")
    feeds = (jobs.filter((F.col("job_type") == "CHANGEFEED") & ~F.col("status").isin("failed", "canceled"))
             .join(starts.select("workflow_id", "t"), on="workflow_id"))
    t_secs = epoch_seconds_half_up(F.col("t"))
    hw = F.col("high_water_timestamp")
    return feeds.select(
        "workflow_id", *K, "job_id", "description", "error", "status", "running_status",
        (hw / F.lit(1000000000).cast("decimal(10,0)")).cast("double").alias("high_water_timestamp"),
        (nanos_to_seconds_half_up(hw) - t_secs).cast("int").alias("latency"),
        (epoch_seconds_half_up(F.col("finished")) - t_secs).cast("int").alias("finished_ago_seconds"),
        _initial_scan_only(F.col("description")).alias("is_initial_scan_only"),
    )


# Drift kinds from most to least severe.
DRIFT_SEVERITY = ("failed", "paused", "unexpected")


def changefeed_drift(saved: DataFrame, job_status: DataFrame, as_of=AS_OF) -> DataFrame:
    """Saved feeds that have since failed, paused or been canceled, with the run's gate."""
    current = job_snapshot_as_of(job_status, as_of, ["status"]).select(*K, "job_id", F.col("status").alias("current_status"))
    j = saved.select("workflow_id", *K, "job_id", F.col("status").alias("saved_status")).join(
        current, on=K + ["job_id"])
    drift = (F.when(F.col("current_status") == "failed", "failed")
             .when(F.col("current_status") == "canceled", "unexpected")
             .when((F.col("saved_status") == "running") & (F.col("current_status") == "paused"), "paused"))
    rank = F.when(F.col("drift") == "failed", 0).when(F.col("drift") == "paused", 1).otherwise(2)
    drifted = j.withColumn("drift", drift).filter(F.col("drift").isNotNull())
    gate = (drifted.groupBy("workflow_id", *K)
            .agg(F.min(rank).alias("_rank"))
            .select("workflow_id", *K,
                    F.element_at(F.array(*[F.lit(d) for d in DRIFT_SEVERITY]), F.col("_rank") + 1).alias("gate")))
    return (drifted.join(gate, on=["workflow_id", *K])
            .select("workflow_id", *K, "job_id", "saved_status", "current_status", "drift", "gate"))


PHASES = ("pause", "resume", "move")


def changefeed_action_plan(maintenance_runs: DataFrame, job_status: DataFrame, phase: str = "pause",
                           as_of=AS_OF) -> DataFrame:
    """Feeds to pause, resume or move in clusters with instances to retire."""
    if phase not in PHASES:
        raise ValueError(f"phase must be one of {PHASES}")
    clusters = (repaves_in_progress(maintenance_runs)
                .filter(F.size("old_instance_ids") > 0).select(*K))
    feeds = (recent_jobs(job_status, as_of, fields=["coordinator_id"]).filter(F.col("job_type") == "CHANGEFEED")
             .join(clusters, on=K, how="left_semi"))
    if phase == "resume":
        feeds = feeds.filter(F.col("status") == "paused")
    elif phase == "move":
        feeds = feeds.filter(~F.col("status").isin("failed", "canceled"))
    return feeds.select(*K, "job_id", "status", F.lit(phase).alias("action"), "coordinator_id")


def coordinator_plan(moves: DataFrame, generations: DataFrame) -> DataFrame:
    """Round-robin targets on new nodes for movable feeds; flag old coordinators.

    Feeds are ranked by job id and new nodes by node id within each cluster,
    then joined on ``K`` and ``(rank - 1) mod n``: an equi-join, not a
    cross product of feeds and nodes.
    """
    new = (rank_within(generations.filter(F.col("generation") == "new"), K, ["node_id"], "_pos")
           .withColumn("slot", F.col("_pos") - 1).drop("_pos"))
    n_new = new.groupBy(*K).agg(F.count("*").alias("n_new"))
    feeds = (rank_within(moves, K, ["job_id"], "rank")
             .join(n_new, on=K, how="left")
             .withColumn("slot", F.when(F.col("n_new") > 0, F.pmod(F.col("rank") - 1, F.col("n_new")))))
    targets = new.select(*K, "slot", F.col("node_id").alias("target_node"))
    old = (generations.filter(F.col("generation") == "old")
           .select(*K, F.col("node_id").alias("coordinator_id"), F.lit(True).alias("_old")))
    return (feeds.join(targets, on=K + ["slot"], how="left")
            .join(old, on=K + ["coordinator_id"], how="left")
            .select(*K, "job_id", "coordinator_id", "target_node",
                    F.coalesce(F.col("_old"), F.lit(False)).alias("on_old_node")))


def job_transitions(job_status: DataFrame, maintenance_runs: DataFrame) -> DataFrame:
    """Outcome of each pause or resume request from its status polls.

    A pause is decided by the first status other than ``running`` or
    ``pause-requested``; a resume by the first ``running``, ``failed`` or
    ``canceled``. Polls count from the run start ``t0`` for 300 s.
    """
    polls = (job_status.filter(F.col("poll_goal").isNotNull())
             .select("workflow_id", *K, "job_id", F.col("poll_goal").alias("goal"), "observed_at", "status")
             .dropDuplicates())
    t0 = (maintenance_runs.groupBy("run_id").agg(F.min("created_at").alias("t0"))
          .withColumnRenamed("run_id", "workflow_id"))
    j = polls.join(t0, on="workflow_id")
    in_window = ((F.col("observed_at") >= F.col("t0"))
                 & (F.col("observed_at") <= F.col("t0") + F.expr(f"INTERVAL {TRANSITION_TIMEOUT_S} SECONDS")))
    deciding = F.when(F.col("goal") == "pause", ~F.col("status").isin("running", "pause-requested")) \
        .when(F.col("goal") == "resume", F.col("status").isin("running", "failed", "canceled")) \
        .otherwise(F.lit(False))
    decided = (j.groupBy("workflow_id", *K, "job_id", "goal", "t0")
               .agg(F.min(F.when(in_window & deciding, F.struct("observed_at", "status"))).alias("d")))
    elapsed = (F.unix_micros(F.col("d.observed_at")) - F.unix_micros(F.col("t0"))) / F.lit(1e6)
    return decided.select(
        "workflow_id", *K, "job_id", "goal",
        F.coalesce(F.col("d.status"), F.lit("timeout")).alias("outcome"),
        F.when(F.col("d").isNotNull(), elapsed).otherwise(F.lit(float(TRANSITION_TIMEOUT_S)))
        .cast("double").alias("elapsed_s"))
