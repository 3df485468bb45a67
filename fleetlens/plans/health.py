"""The fleet health report and the health-check workflow around it.

``fleet_health_report`` unions the nine checks (and optionally the volume
check) for every cluster at once. The checks share scans of the same
inputs, and Spark reuses the identical exchanges inside the one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF, lit_ts
from fleetlens.functions.reuse import computed_once
from fleetlens.schemas import K
from fleetlens.sinks.store import append_new_keys, publish_version, upsert_version, write_csv
from fleetlens.sources import FleetTables, fleet_clusters, scan_group_members, scan_lb_members, scan_nodes, tagged_groups
from fleetlens.operators.fleet import live_instances
from fleetlens.operators import checks
from fleetlens.operators.access import default_account
from fleetlens.operators.changefeeds import changefeed_metrics, changefeed_verdicts
from fleetlens.operators.workflow import (
    CHECK_ORDER,
    LOG_KEY,
    STATE_KEY,
    append_check_results,
    failed_checks,
    pending_checks,
    record_workflow_start,
    report_chunks,
    report_header,
)

REPORT_COLUMNS = K + ["position", "check_type", "check_result", "details"]


def fleet_health_report(t: FleetTables, as_of=AS_OF, include_volumes: bool = False,
                        only: set[str] | None = None, clusters: DataFrame | None = None) -> DataFrame:
    """Nine health checks for every cluster, as one table of verdicts.

    Each input is reduced once to a per-cluster feature table (catalog,
    nodes, instances, groups, changefeeds); the features are joined onto
    the cluster list and each cluster row explodes into its verdicts.
    With ``only`` (check types) the inputs of other checks are not read; with
    ``clusters`` (``K``) only their status rows are.
    """
    joined = fleet_clusters(t.scaling_groups).select(*K)
    node_status, job_status, catalog = t.node_status, t.job_status, t.catalog_snapshots
    if clusters is not None:
        joined, node_status, job_status, catalog = (
            df.join(clusters, on=K, how="left_semi") for df in (joined, node_status, job_status, catalog))
    needed = set().union(*(checks.FEATURES_OF[c] for c in (checks.FEATURES_OF if only is None else only)))
    if needed & {"nodes", "instances"}:
        # The current node view (one row per node) feeds two features that need
        # different columns. Writing it once to the shared checkpoint folder means
        # the status history is read once; the view is small next to that history.
        nodes = scan_nodes(node_status, as_of).checkpoint(eager=True)
    features = []
    if "catalog" in needed:
        features.append(checks.catalog_features(catalog, as_of))
    if "nodes" in needed:
        features.append(checks.node_features(nodes))
    if "instances" in needed:
        features.append(checks.instance_features(live_instances(t.instances), nodes))
    if "groups" in needed:
        tagged = tagged_groups(t.scaling_groups)
        features.append(checks.group_features(tagged, scan_group_members(t.scaling_groups),
                                              scan_lb_members(t.scaling_groups, tagged=tagged)))
    if "feeds" in needed:
        features.append(checks.feed_features(changefeed_verdicts(changefeed_metrics(job_status, as_of, texts=False))))
    for f in features:
        joined = joined.join(f, on=K, how="left")
    report = checks.verdict_rows(joined, only=only)
    if include_volumes:
        volumes = checks.volume_mismatch_check(joined.select(*K), t.scaling_groups, t.instances) \
            .withColumn("position", F.lit(len(checks.REPORT_CHECKS) + 1))
        report = report.unionByName(volumes)
    return report.select(*REPORT_COLUMNS)


LOG_COLUMNS = K + ["account", "workflow_id", "check_type", "exec_time", "check_result", "check_output"]


def stamped_results(report: DataFrame, workflow_id: str, as_of=AS_OF, account: str | None = None) -> DataFrame:
    """Report rows as log rows: account, workflow id, exec time and JSON output."""
    acct = F.lit(account) if account else default_account()
    return report.select(*K, acct.alias("account"), F.lit(workflow_id).alias("workflow_id"), "check_type",
                         lit_ts(as_of).alias("exec_time"), "check_result",
                         F.to_json(F.struct(F.col("details").alias("details"))).alias("check_output"))


def health_check_workflow(t: FleetTables, out_dir: str, workflow_id: str, as_of=AS_OF,
                          account: str | None = None, export_csv: bool = False) -> dict[str, DataFrame]:
    """Run a workflow end to end and persist its tables under ``out_dir``.

    Records an ``InProgress`` row per cluster, appends the results to the log
    (partitioned by workflow, only keys not logged yet; the rest are
    conflicts), sets each cluster's state to ``Success`` at the last check,
    and writes the failure report. Returns the result rows and the tables.
    """
    spark = t.spark
    clusters = fleet_clusters(t.scaling_groups).select(*K)
    log_path = f"{out_dir}/check_log"
    append_new_keys(spark, append_check_results(t.check_runs).select(*LOG_COLUMNS), log_path, LOG_KEY,
                    partition_by="workflow_id")
    started = record_workflow_start(clusters, t.check_runs, workflow_id, as_of)
    append_new_keys(spark, started, f"{out_dir}/workflow_state", STATE_KEY)
    results = stamped_results(fleet_health_report(t, as_of), workflow_id, as_of, account).select(*LOG_COLUMNS).checkpoint()
    appended, conflicts = append_new_keys(spark, results, log_path, LOG_KEY, partition_by="workflow_id")
    done = results.select(*K, "account", "workflow_id").distinct().select(
        *K, "account", "workflow_id", F.lit(CHECK_ORDER[-1]).alias("check_type"),
        lit_ts(as_of).alias("exec_time"), F.lit("Success").alias("status"), F.lit(0).alias("retry_count"))
    state = upsert_version(spark, done, f"{out_dir}/workflow_state_current", STATE_KEY)
    log = spark.read.parquet(log_path)
    failures = failed_checks(log, workflow_id)
    publish_version(t.spark, report_chunks(failures, report_header(workflow_id)), f"{out_dir}/report")
    if export_csv:
        write_csv(failures.select("cluster_name", "check_type", "check_result", "check_output"),
                  f"{out_dir}/failures_csv")
    return {"results": results, "appended": appended, "conflicts": conflicts, "log": log,
            "state": state}


def health_check_resume(t: FleetTables, out_dir: str, workflow_id: str, as_of=AS_OF) -> DataFrame:
    """Evaluate only the checks still due per cluster of a stopped workflow.

    Clusters in state ``Failed`` have no due checks. Only the inputs of due
    checks are read, and of the status tables only the rows of clusters with
    such a check. New results are appended to the log, which starts with the
    results so far, without overwriting, and each cluster's state is
    advanced to the last check evaluated.
    """
    clusters = fleet_clusters(t.scaling_groups).select(*K)
    due = computed_once(pending_checks(t.check_runs, clusters, workflow_id))
    checks_due = {r.check_type for r in due.select("check_type").distinct().collect()}
    if not checks_due:
        checks_due = {CHECK_ORDER[-1]}  # no row is due: the plan stays small and gives none
    report = fleet_health_report(t, as_of, only=checks_due, clusters=due.select(*K).distinct())
    rows = due.join(report.drop("position"), on=K + ["check_type"]).select(
        *K, "account", "workflow_id", "check_type", "position", "check_result", "details")
    if out_dir:
        results = (rows.withColumn("exec_time", lit_ts(as_of))
                   .withColumn("check_output", F.to_json(F.struct(F.col("details").alias("details"))))
                   .select(*LOG_COLUMNS))
        append_new_keys(t.spark, append_check_results(t.check_runs).select(*LOG_COLUMNS), f"{out_dir}/check_log", LOG_KEY,
                        partition_by="workflow_id")
        append_new_keys(t.spark, results, f"{out_dir}/check_log", LOG_KEY, partition_by="workflow_id")
        advanced = (rows.groupBy(*K, "account", "workflow_id")
                    .agg(F.max_by("check_type", "position").alias("check_type"))
                    .select(*K, "account", "workflow_id", "check_type", lit_ts(as_of).alias("exec_time"),
                            F.lit("Success").alias("status"), F.lit(0).alias("retry_count")))
        upsert_version(t.spark, advanced, f"{out_dir}/workflow_state_current", STATE_KEY)
    return rows
