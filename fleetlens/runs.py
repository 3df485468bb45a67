"""Runnable jobs: one function per report or plan, taking ``(spark, data_dir)``.

``data_dir`` is a folder of exported fleet tables (``<table>.parquet``).
Each job reads what it needs with declared schemas and returns the result
as a DataFrame; jobs that persist tables write them under the session's
shared checkpoint folder (``spark.checkpoint.dir``) and return what they
wrote. Defaults: ``as_of`` is the end of the observed window, and the
report workflow is the first one of the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF
from fleetlens.functions.reuse import computed_once
from fleetlens.schemas import K
from fleetlens.session import shared_dir
from fleetlens.sinks.store import append_new_keys, publish_version, upsert_version, write_csv, write_json_lines
from fleetlens import sources as src
from fleetlens.operators import access, alerts, changefeeds as cf, checks, exclusions, fleet, monitoring, periods, repave as rp, trends
from fleetlens.operators.changelog import change_log_events
from fleetlens.operators import workflow as wf
from fleetlens.operators.incidents import health_incidents
from fleetlens.plans import access as access_plans
from fleetlens.plans import health, metric_backfill, metric_history, settings_history, workflow_events
from fleetlens.plans import repave as repave_plans

REPORT_WORKFLOW = "hc-20261201-0030"
NEW_WORKFLOW = "hc-20261201-0300"


def _t(spark: SparkSession, data_dir: str) -> src.FleetTables:
    return src.FleetTables(spark, data_dir)


def _clusters(t: src.FleetTables) -> DataFrame:
    return src.fleet_clusters(t.scaling_groups).select(*K)


# --- scans -------------------------------------------------------------------

def run_scan_scaling_groups(spark, data_dir):
    return src.scan_scaling_groups(_t(spark, data_dir).scaling_groups)


def run_scan_group_members(spark, data_dir):
    return src.scan_group_members(_t(spark, data_dir).scaling_groups)


def run_scan_instances(spark, data_dir):
    return src.scan_instances(_t(spark, data_dir).instances)


def run_scan_volumes(spark, data_dir):
    return src.scan_volumes(_t(spark, data_dir).instances)


def run_scan_lb_members(spark, data_dir):
    return src.scan_lb_members(_t(spark, data_dir).scaling_groups)


def run_scan_nodes(spark, data_dir):
    return src.scan_nodes(_t(spark, data_dir).node_status, AS_OF)


def run_scan_store_metrics(spark, data_dir):
    return src.scan_store_metrics(_t(spark, data_dir).node_status, AS_OF)


def run_scan_settings(spark, data_dir):
    return src.scan_settings(_t(spark, data_dir).catalog_snapshots, AS_OF)


def run_scan_catalog(spark, data_dir, table="job_status", keys=None):
    t = _t(spark, data_dir)
    return src.scan_catalog(t.table(table), fleet.under_maintenance(t.maintenance_runs) if keys is None else keys)


def run_clean_metric_samples(spark, data_dir):
    clean, quarantine = src.clean_metric_samples(_t(spark, data_dir).metric_samples)
    quarantine.write.parquet(shared_dir(spark, "metric_quarantine"))
    return clean


def run_job_snapshot_as_of(spark, data_dir):
    return src.job_snapshot_as_of(_t(spark, data_dir).job_status, AS_OF)


def run_cluster_catalog(spark, data_dir):
    return src.cluster_catalog(_t(spark, data_dir).scaling_groups)


def run_user_requests(spark, data_dir):
    return src.user_requests(_t(spark, data_dir).text_captures)


def run_user_request_rejects(spark, data_dir):
    return src.user_request_rejects(_t(spark, data_dir).text_captures)


# --- identity and inventory ----------------------------------------------------

def run_cluster_identity(spark, data_dir):
    return fleet.cluster_identity(_t(spark, data_dir).scaling_groups)


def run_live_instances(spark, data_dir):
    return fleet.live_instances(_t(spark, data_dir).instances)


def run_instance_node_map(spark, data_dir):
    t = _t(spark, data_dir)
    return fleet.instance_node_map(t.instances, t.node_status, AS_OF)


def _generations(t, as_of=AS_OF):
    return fleet.replacement_nodes(t.maintenance_runs, t.instances, t.node_status, as_of)


def run_replacement_nodes(spark, data_dir):
    return _generations(_t(spark, data_dir))


# --- checks --------------------------------------------------------------------

def run_version_check(spark, data_dir):
    t = _t(spark, data_dir)
    return checks.version_check(_clusters(t), t.node_status, t.catalog_snapshots, AS_OF)


def run_protected_timestamp_check(spark, data_dir):
    t = _t(spark, data_dir)
    return checks.protected_timestamp_check(_clusters(t), t.catalog_snapshots, AS_OF)


def run_lb_health_check(spark, data_dir):
    t = _t(spark, data_dir)
    return checks.lb_health_check(_clusters(t), t.scaling_groups)


def run_az_balance_check(spark, data_dir):
    t = _t(spark, data_dir)
    return checks.az_balance_check(_clusters(t), t.instances)


def run_zone_config_check(spark, data_dir):
    t = _t(spark, data_dir)
    return checks.zone_config_check(_clusters(t), t.catalog_snapshots, AS_OF)


def run_backup_schedule_check(spark, data_dir):
    t = _t(spark, data_dir)
    return checks.backup_schedule_check(_clusters(t), t.catalog_snapshots, AS_OF)


def run_orphan_check(spark, data_dir):
    t = _t(spark, data_dir)
    return checks.orphan_check(_clusters(t), t.instances, t.node_status, t.catalog_snapshots, AS_OF)


def _verdicts(t, as_of=AS_OF):
    return cf.changefeed_verdicts(cf.changefeed_metrics(t.job_status, as_of, texts=False))


def run_changefeed_check(spark, data_dir):
    t = _t(spark, data_dir)
    return checks.changefeed_check(_clusters(t), _verdicts(t), t.catalog_snapshots, AS_OF)


def run_member_health_check(spark, data_dir):
    t = _t(spark, data_dir)
    return checks.member_health_check(_clusters(t), t.scaling_groups)


def run_node_liveness_check(spark, data_dir):
    t = _t(spark, data_dir)
    return checks.node_liveness_check(_clusters(t), t.node_status, AS_OF)


def run_backup_recency_check(spark, data_dir):
    t = _t(spark, data_dir)
    return checks.backup_recency_check(_clusters(t), t.job_status, t.catalog_snapshots, AS_OF)


def run_volume_mismatch_check(spark, data_dir):
    t = _t(spark, data_dir)
    return checks.volume_mismatch_check(_clusters(t), t.scaling_groups, t.instances)


def run_descriptor_check(spark, data_dir):
    return checks.descriptor_check(_t(spark, data_dir).text_captures)


def run_fleet_health_report(spark, data_dir):
    return health.fleet_health_report(_t(spark, data_dir), AS_OF)


# --- jobs and changefeeds ------------------------------------------------------

def run_recent_jobs(spark, data_dir):
    return cf.recent_jobs(_t(spark, data_dir).job_status, AS_OF)


def run_changefeed_metrics(spark, data_dir):
    return cf.changefeed_metrics(_t(spark, data_dir).job_status, AS_OF)


def run_changefeed_verdicts(spark, data_dir):
    return _verdicts(_t(spark, data_dir))


def run_upsert_changefeed_snapshot(spark, data_dir):
    t = _t(spark, data_dir)
    rows = repave_plans.changefeed_snapshot(t.maintenance_runs, t.job_status)
    root = shared_dir(spark, "changefeed_job_details")
    upsert_version(spark, rows, root, ["workflow_id", "job_id"])
    return upsert_version(spark, rows, root, ["workflow_id", "job_id"])


def run_changefeed_drift(spark, data_dir):
    t = _t(spark, data_dir)
    saved = repave_plans.changefeed_snapshot(t.maintenance_runs, t.job_status)
    return cf.changefeed_drift(saved, t.job_status, AS_OF)


def run_changefeed_action_plan(spark, data_dir):
    t = _t(spark, data_dir)
    return cf.changefeed_action_plan(t.maintenance_runs, t.job_status, "pause", AS_OF).drop("coordinator_id")


def run_coordinator_plan(spark, data_dir):
    return repave_plans.coordinator_moves(_t(spark, data_dir), AS_OF)


def run_job_transitions(spark, data_dir):
    t = _t(spark, data_dir)
    return cf.job_transitions(t.job_status, t.maintenance_runs)


def run_changefeed_lag_trend(spark, data_dir):
    t = _t(spark, data_dir)
    return trends.changefeed_lag_trend(t.job_status, t.changefeed_history, as_of=AS_OF)


# --- repave ----------------------------------------------------------------------

def run_capacity_plan(spark, data_dir):
    t = _t(spark, data_dir)
    return rp.capacity_plan(t.maintenance_runs, t.scaling_groups, t.node_status, AS_OF)


def run_min_capacity_plan(spark, data_dir):
    return rp.min_capacity_plan(_t(spark, data_dir).scaling_groups, "decrease")


def run_scale_in_selection(spark, data_dir):
    t = _t(spark, data_dir)
    plan = rp.capacity_plan(t.maintenance_runs, t.scaling_groups, t.node_status, AS_OF)
    return rp.scale_in_selection(plan, t.scaling_groups, t.instances)


def run_member_batches(spark, data_dir):
    t = _t(spark, data_dir)
    return rp.member_batches(t.maintenance_runs, t.scaling_groups, "standby")


def run_scale_out_readiness(spark, data_dir):
    t = _t(spark, data_dir)
    return rp.scale_out_readiness(t.maintenance_runs, t.scaling_groups)


def run_group_az_distribution(spark, data_dir):
    return rp.group_az_distribution(_t(spark, data_dir).scaling_groups)


def run_range_health(spark, data_dir):
    return rp.range_health(_t(spark, data_dir).node_status, AS_OF)


def run_node_range_totals(spark, data_dir):
    return rp.node_range_totals(_t(spark, data_dir).node_status, AS_OF)


def run_preflight_gate(spark, data_dir):
    t = _t(spark, data_dir)
    return rp.preflight_gate(_clusters(t), t.job_status, t.scaling_groups, t.node_status, AS_OF)


def run_decommission_batches(spark, data_dir):
    t = _t(spark, data_dir)
    return rp.decommission_batches(computed_once(_generations(t)), t.node_status, AS_OF)


def run_upgrade_plan(spark, data_dir):
    t = _t(spark, data_dir)
    return rp.upgrade_plan(t.maintenance_runs, t.node_status, t.instances, AS_OF)


def run_cron_target_node(spark, data_dir):
    return rp.cron_target_node(_generations(_t(spark, data_dir)))


def run_cron_merge_plan(spark, data_dir):
    t = _t(spark, data_dir)
    return rp.cron_merge_plan(_generations(t), t.text_captures)


def run_lb_refresh_plan(spark, data_dir):
    t = _t(spark, data_dir)
    return rp.lb_refresh_plan(t.maintenance_runs, t.scaling_groups)


def run_connection_drain(spark, data_dir):
    t = _t(spark, data_dir)
    return rp.connection_drain(computed_once(_generations(t)), t.node_status, AS_OF)


def run_hydration_progress(spark, data_dir):
    t = _t(spark, data_dir)
    return rp.hydration_progress(computed_once(_generations(t)), t.node_status, AS_OF)


def run_upsert_instance_snapshot(spark, data_dir):
    t = _t(spark, data_dir)
    rows = repave_plans.instance_snapshot(t.maintenance_runs, t.scaling_groups)
    root = shared_dir(spark, "clusters_info")
    return upsert_version(spark, rows, root, K)


def run_repave_precheck(spark, data_dir):
    return repave_plans.repave_precheck(_t(spark, data_dir), shared_dir(spark, "repave_precheck"), AS_OF)


def run_repave_capacity_change(spark, data_dir):
    return repave_plans.repave_capacity_change(_t(spark, data_dir), AS_OF)


def run_repave_cutover(spark, data_dir):
    return repave_plans.repave_cutover(_t(spark, data_dir), AS_OF)


def run_repave_retire(spark, data_dir):
    return repave_plans.repave_retire(_t(spark, data_dir), AS_OF)


# --- monitoring --------------------------------------------------------------------

def run_sustained_cpu(spark, data_dir):
    return monitoring.sustained_cpu(_t(spark, data_dir).metric_samples, AS_OF)


def run_rate_throttle_plan(spark, data_dir):
    return monitoring.rate_throttle_plan(_t(spark, data_dir).catalog_snapshots, AS_OF)


def run_cpu_throttle_decision(spark, data_dir):
    t = _t(spark, data_dir)
    return monitoring.cpu_throttle_decision(t.metric_samples, t.catalog_snapshots)


def run_disk_full_forecast(spark, data_dir):
    return trends.disk_full_forecast(_t(spark, data_dir).metric_samples, AS_OF)


def run_maintenance_impact(spark, data_dir):
    t = _t(spark, data_dir)
    return trends.maintenance_impact(t.maintenance_runs, t.metric_samples, t.job_status, AS_OF)


def run_metric_history(spark, data_dir):
    root = shared_dir(spark, "metric_history")
    metric_history.load_samples(spark, _t(spark, data_dir).metric_samples, root)
    return metric_history.stored_history(spark, root)


def run_capacity_review(spark, data_dir):
    return trends.capacity_review(_t(spark, data_dir).metric_samples, AS_OF)


def run_metric_backfill(spark, data_dir):
    t = _t(spark, data_dir)
    added, rejects = metric_backfill.metric_backfill(t.metric_responses, t.metric_samples)
    rejects.write.parquet(shared_dir(spark, "metric_response_quarantine"))
    return added


# --- periods -----------------------------------------------------------------------

def run_range_incidents(spark, data_dir):
    return periods.range_incidents(_t(spark, data_dir).node_status, AS_OF)


def run_changefeed_slo(spark, data_dir):
    return periods.changefeed_slo(run_changefeed_lag_trend(spark, data_dir), AS_OF)


def run_exclusion_periods(spark, data_dir):
    return periods.exclusion_periods(_t(spark, data_dir).exclusion_requests, AS_OF)


def run_maintenance_conflicts(spark, data_dir):
    t = _t(spark, data_dir)
    return periods.maintenance_conflicts(t.maintenance_runs, t.job_status, AS_OF)


def run_settings_history(spark, data_dir):
    return settings_history.load_collections(spark, _t(spark, data_dir).catalog_snapshots, shared_dir(spark, "settings_history"))


def run_workflow_events(spark, data_dir):
    events = workflow_events.workflow_events(_t(spark, data_dir), AS_OF)
    return workflow_events.log_events(spark, events, shared_dir(spark, "workflow_events"))


# --- access ------------------------------------------------------------------------

def _missing(t):
    return access.missing_users(src.user_requests(t.text_captures), t.user_registry)


def run_missing_users(spark, data_dir):
    return _missing(_t(spark, data_dir))


def run_role_grants(spark, data_dir):
    t = _t(spark, data_dir)
    return access.role_grants(_missing(t), access.default_policy(spark))


def run_credential_lookup(spark, data_dir):
    t = _t(spark, data_dir)
    return access.credential_lookup(_missing(t), t.credential_tags)


def run_register_users(spark, data_dir):
    t = _t(spark, data_dir)
    missing = _missing(t)
    registry = access.register_users(t.user_registry, missing, access.credential_lookup(missing, t.credential_tags),
                                     AS_OF)
    root = shared_dir(spark, "user_registry")
    publish_version(spark, registry.drop("is_new"), root)
    return registry


def run_user_provisioning(spark, data_dir):
    return access_plans.user_provisioning(_t(spark, data_dir), shared_dir(spark, "user_provisioning"), AS_OF)


def run_access_review(spark, data_dir):
    t = _t(spark, data_dir)
    return access.access_review(t.text_captures, t.user_registry)


# --- alerts ----------------------------------------------------------------------

def run_mute_rule_plan(spark, data_dir):
    return alerts.mute_rule_plan(_t(spark, data_dir).maintenance_runs, alerts.DEFAULT_KINDS, AS_OF)


def run_mute_rule_maintenance(spark, data_dir):
    """Extend the mute rules that the repaves in progress planned; unknown slugs are skipped."""
    t = _t(spark, data_dir)
    planned = alerts.mute_rule_plan(t.maintenance_runs, alerts.DEFAULT_KINDS, AS_OF).select("slug")
    return alerts.mute_rule_maintenance(t.mute_rules, planned, "extend", AS_OF)


# --- workflow bookkeeping ------------------------------------------------------------

def run_append_check_results(spark, data_dir):
    t = _t(spark, data_dir)
    path = shared_dir(spark, "check_log")
    log = wf.append_check_results(t.check_runs).select(*health.LOG_COLUMNS)
    append_new_keys(spark, log, path, wf.LOG_KEY, partition_by="workflow_id")
    append_new_keys(spark, log, path, wf.LOG_KEY, partition_by="workflow_id")
    return spark.read.parquet(path).select(*health.LOG_COLUMNS)


def run_check_result_conflicts(spark, data_dir):
    return wf.check_result_conflicts(_t(spark, data_dir).check_runs)


def run_workflow_retry_state(spark, data_dir):
    return wf.workflow_retry_state(_t(spark, data_dir).check_runs)


def run_pending_checks(spark, data_dir):
    t = _t(spark, data_dir)
    return wf.pending_checks(t.check_runs, _clusters(t), REPORT_WORKFLOW)


def run_record_workflow_start(spark, data_dir):
    t = _t(spark, data_dir)
    rows = wf.record_workflow_start(_clusters(t), t.check_runs, NEW_WORKFLOW, AS_OF)
    path = shared_dir(spark, "workflow_state")
    append_new_keys(spark, rows, path, ["workflow_id", *K, "account"])
    return spark.read.parquet(path)


def _log(t):
    return wf.append_check_results(t.check_runs)


def run_failed_checks(spark, data_dir):
    return wf.failed_checks(_log(_t(spark, data_dir)), REPORT_WORKFLOW)


def run_export_failures_csv(spark, data_dir):
    rows = wf.failed_checks(_log(_t(spark, data_dir)), REPORT_WORKFLOW).select(
        "cluster_name", "check_type", "check_result", "check_output")
    path = write_csv(rows, shared_dir(spark, "failures_csv"))
    return spark.read.options(header=True, quote='"', escape='"', multiLine=True).csv(path).select(
        *[F.col(c).cast("string") for c in ("cluster_name", "check_type", "check_result", "check_output")])


def run_report_chunks(spark, data_dir):
    return wf.report_chunks(wf.failed_checks(_log(_t(spark, data_dir)), REPORT_WORKFLOW),
                            wf.report_header(REPORT_WORKFLOW))


def run_change_log_events(spark, data_dir):
    events = change_log_events(_t(spark, data_dir).maintenance_runs)
    write_json_lines(events, shared_dir(spark, "change_log_events"))
    return events


def run_health_check_workflow(spark, data_dir):
    out = health.health_check_workflow(_t(spark, data_dir), shared_dir(spark, "health_check"), NEW_WORKFLOW, AS_OF)
    return out["results"]


def run_health_check_resume(spark, data_dir):
    return health.health_check_resume(_t(spark, data_dir), shared_dir(spark, "health_check_resume"),
                                      REPORT_WORKFLOW, AS_OF)


def run_health_incidents(spark, data_dir):
    out = health.health_check_workflow(_t(spark, data_dir), shared_dir(spark, "health_check"), NEW_WORKFLOW, AS_OF)
    return health_incidents(out["log"], NEW_WORKFLOW)


# --- exclusions ---------------------------------------------------------------------

def run_discover_nodes(spark, data_dir):
    t = _t(spark, data_dir)
    return exclusions.discover_nodes(t.node_status, exclusions.current_exclusions(t.catalog_snapshots, AS_OF), AS_OF)
