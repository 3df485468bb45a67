"""Health checks: each returns one verdict row per cluster,
``(K, check_type, check_result, details)``.

A check that needs the cluster's database first consults the latest catalog
collection at ``as_of``; a missing or failed collection gives ``error`` with
empty details. Every check aggregates its inputs by ``K`` (partial
aggregation on the map side) and left-joins onto the cluster list, so a
cluster with no input rows still gets a verdict.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF, epoch, lit_ts
from fleetlens.schemas import K
from fleetlens.sources import (
    cluster_members,
    job_snapshot_as_of,
    latest_catalog,
    scan_group_members,
    scan_lb_members,
    scan_nodes,
    member_volumes,
    tagged_groups,
)
from fleetlens.operators.fleet import live_instances, map_instances_to_nodes

# Protected-timestamp records older than this many seconds are stale (25 h).
STALE_RECORD_SECONDS = 90000
# Number of replicas the default range must keep.
DEFAULT_REPLICAS = 5
# Number of active backup schedules a cluster must have.
BACKUP_SCHEDULES = 2

def _empty():
    return F.array().cast("array<string>")


def _verdicts(df: DataFrame, check_type: str) -> DataFrame:
    return df.select(*K, F.lit(check_type).alias("check_type"), "check_result",
                     F.coalesce(F.col("details"), _empty()).alias("details"))


def _ids_text(ids):
    return F.transform(ids, lambda i: i.cast("string"))


# --- per-cluster features -----------------------------------------------------------
#
# Each feature table has one row per cluster and comes from one aggregate over
# one input. The checks below are expressions over these columns, so a report
# of all checks joins each feature table once instead of re-reading inputs.

def catalog_features(catalog: DataFrame, as_of=AS_OF) -> DataFrame:
    """``K, readable, stale_ids, replicas_n, backup_n`` from the latest collection at ``as_of``."""
    cutoff = F.lit(Decimal(epoch(as_of) - STALE_RECORD_SECONDS) * Decimal(1000000000)).cast("decimal(38,10)")
    pattern = r"num_replicas\s*=\s*([0-9]+)"
    readable = F.col("collection_error").isNull()
    stale = F.array_sort(F.transform(F.filter(F.coalesce("protected_timestamps", F.array()),
                                              lambda r: r["ts"] < cutoff), lambda r: r["record_id"]))
    replicas = F.when(F.col("zone_config").rlike(pattern),
                      F.regexp_extract("zone_config", pattern, 1).try_cast("bigint"))
    backups = F.coalesce(F.size(F.filter(
        "schedules", lambda s: (s["label"] == "backup_schedule") & (s["schedule_status"] == "ACTIVE"))), F.lit(0))
    return latest_catalog(catalog, as_of).select(
        *K, readable.alias("readable"), F.when(readable, stale).alias("stale_ids"),
        F.when(readable, replicas).alias("replicas_n"), F.when(readable, backups).alias("backup_n"))


def node_features(nodes: DataFrame) -> DataFrame:
    """``K, n_nodes, n_tags, bad_ids, tag_nodes`` from the current node view."""
    tag_mm = F.substring_index(F.regexp_replace("build_tag", "^v", ""), ".", 2)
    per_tag = (nodes.withColumn("_bad", F.when(F.col("server_version") != tag_mm, F.col("node_id")))
               .groupBy(*K, "build_tag")
               .agg(F.array_sort(F.collect_list("node_id")).alias("ids"), F.collect_list("_bad").alias("bad")))
    return (per_tag.groupBy(*K)
            .agg(F.sum(F.size("ids")).alias("n_nodes"), F.count("*").alias("n_tags"),
                 _ids_text(F.array_sort(F.flatten(F.collect_list("bad")))).alias("bad_ids"),
                 F.array_sort(F.collect_list(F.concat(F.col("build_tag"), F.lit(":"),
                                                      F.array_join(_ids_text(F.col("ids")), ","))))
                 .alias("tag_nodes")))


def instance_features(live: DataFrame, nodes: DataFrame) -> DataFrame:
    """``K, n_live, orphans, n_zone_a, n_zone_b, n_zone_c`` from live instances and node hosts."""
    per = map_instances_to_nodes(live, nodes, keep=("availability_zone",))
    return per.groupBy(*K).agg(
        F.count("*").alias("n_live"),
        F.array_sort(F.collect_list(F.when(F.col("node_id").isNull(), F.col("instance_id")))).alias("orphans"),
        *[F.count_if(F.col("availability_zone") == F.concat(F.col("region"), F.lit(z))).alias(f"n_zone_{z}")
          for z in "abc"])


def group_features(tagged: DataFrame, members: DataFrame, lb_members: DataFrame) -> DataFrame:
    """``K, has_lb, healthy, member_flags, oos_ids`` from the tagged groups."""
    has_lb = tagged.groupBy(*K).agg(F.bool_or(F.col("balancer").isNotNull()).alias("has_lb"))
    flags = F.array_distinct(F.concat(
        F.collect_list(F.when(F.col("health_status") != "Healthy", F.concat(F.lit("unhealthy:"), "instance_id"))),
        F.collect_list(F.when(F.col("lifecycle_state") == "Standby", F.concat(F.lit("standby:"), "instance_id")))))
    member = members.groupBy(*K).agg(F.count_if(F.col("health_status") == "Healthy").alias("healthy"),
                                     F.array_sort(flags).alias("member_flags"))
    oos = lb_members.groupBy(*K).agg(F.array_sort(F.collect_set(
        F.when(F.col("state") == "OutOfService", F.col("instance_id")))).alias("oos_ids"))
    return has_lb.join(member, on=K, how="full").join(oos, on=K, how="full")


def feed_features(verdicts: DataFrame) -> DataFrame:
    """``K, feeds_failing, feeds_listed`` from changefeed verdicts."""
    listed = F.when(F.col("verdict").isin("WARN", "FAIL", "ELSE"),
                    F.concat(F.col("verdict"), F.lit(":"), F.col("job_id").cast("string")))
    return verdicts.groupBy(*K).agg(F.bool_or(F.col("verdict") == "FAIL").alias("feeds_failing"),
                                    F.array_sort(F.collect_list(listed)).alias("feeds_listed"))


# --- verdicts ------------------------------------------------------------------------
#
# Each check is (check_type, applies, result, details) over the joined features.

def _c(name):
    return F.col(name)


def _unreadable():
    return ~F.coalesce(_c("readable"), F.lit(False))


def _version():
    bad = F.coalesce(F.size("bad_ids"), F.lit(0)) > 0
    mixed = F.coalesce(_c("n_tags"), F.lit(0)) > 1
    result = F.when(_unreadable(), "error").when(bad, "fail").when(mixed, "fail").otherwise("pass")
    details = F.when(_unreadable(), _empty()).when(bad, _c("bad_ids")).when(mixed, _c("tag_nodes")).otherwise(_empty())
    return "version_mismatch_check", F.lit(True), result, details


def _protected_timestamps():
    stale = F.coalesce(F.size("stale_ids"), F.lit(0)) > 0
    result = F.when(_unreadable(), "error").when(stale, "fail").otherwise("pass")
    return "ptr_health_check", F.lit(True), result, F.when(_unreadable(), _empty()).otherwise(_c("stale_ids"))


def _balancer():
    no_lb = ~F.coalesce(_c("has_lb"), F.lit(False))
    no_healthy = F.coalesce(_c("healthy"), F.lit(0)) == 0
    failing = F.coalesce(F.size("oos_ids"), F.lit(0)) > 0
    result = F.when(no_lb, "skipped").when(no_healthy, "pass").when(failing, "fail").otherwise("pass")
    details = F.when(no_lb, _empty()).otherwise(_c("oos_ids"))
    return "etl_health_check", _c("deployment_env") != "staging", result, details


def _zones():
    n = [F.coalesce(_c(f"n_zone_{z}"), F.lit(0)) for z in "abc"]
    result = F.when((n[0] == n[1]) & (n[1] == n[2]), "pass").otherwise("fail")
    details = F.array_sort(F.array(*[F.concat(F.col("region"), F.lit(z + ":"), n[i].cast("string"))
                                     for i, z in enumerate("abc")]))
    return "az_health_check", F.lit(True), result, details


def _zone_config(replicas: int = DEFAULT_REPLICAS):
    result = F.when(_unreadable(), "error").when(_c("replicas_n") == replicas, "pass").otherwise("fail")
    details = F.when(_c("replicas_n").isNotNull(), F.array(_c("replicas_n").cast("string")))
    return "zone_config_health_check", F.lit(True), result, details


def _backups(expected: int = BACKUP_SCHEDULES):
    result = F.when(_unreadable(), "error").when(_c("backup_n") == expected, "pass").otherwise("fail")
    details = F.when(_c("backup_n").isNotNull(), F.array(_c("backup_n").cast("string")))
    return "backup_health_check", F.lit(True), result, details


def _orphans():
    same = F.coalesce(_c("n_live"), F.lit(0)) == F.coalesce(_c("n_nodes"), F.lit(0))
    result = F.when(_unreadable(), "error").when(same, "pass").otherwise("fail")
    return "orphan_health_check", F.lit(True), result, F.when(_unreadable(), _empty()).otherwise(_c("orphans"))


def _feeds():
    result = F.when(_unreadable(), "error").when(_c("feeds_failing"), "fail").otherwise("pass")
    applies = _unreadable() | _c("feeds_failing").isNotNull()
    return ("changefeed_health_check", applies, result,
            F.when(_unreadable(), _empty()).otherwise(_c("feeds_listed")))


def _members():
    flagged = F.coalesce(F.size("member_flags"), F.lit(0)) > 0
    return "asg_health_check", F.lit(True), F.when(flagged, "fail").otherwise("pass"), _c("member_flags")


# The fleet report's checks, in report order.
REPORT_CHECKS = (_version, _protected_timestamps, _balancer, _zones, _zone_config, _backups, _orphans, _feeds,
                 _members)


def _emit(features: DataFrame, spec) -> DataFrame:
    check_type, applies, result, details = spec
    return features.filter(applies).select(*K, F.lit(check_type).alias("check_type"), result.alias("check_result"),
                                           F.coalesce(details, _empty()).alias("details"))


def _with(clusters: DataFrame, *features: DataFrame) -> DataFrame:
    out = clusters.select(*K)
    for f in features:
        out = out.join(f, on=K, how="left")
    return out


#: The feature tables that each check is made of.
FEATURES_OF = {
    "version_mismatch_check": {"catalog", "nodes"},
    "ptr_health_check": {"catalog"},
    "etl_health_check": {"groups"},
    "az_health_check": {"instances"},
    "zone_config_health_check": {"catalog"},
    "backup_health_check": {"catalog"},
    "orphan_health_check": {"catalog", "nodes", "instances"},
    "changefeed_health_check": {"catalog", "feeds"},
    "asg_health_check": {"groups"},
}


def verdict_rows(features: DataFrame, specs=REPORT_CHECKS, only=None) -> DataFrame:
    """All checks of ``specs``, or those named in ``only``, as rows
    ``K, position, check_type, check_result, details``."""
    items = []
    for position, make in enumerate(specs, start=1):
        check_type, applies, result, details = make()
        if only is not None and check_type not in only:
            continue
        items.append(F.struct(F.lit(position).alias("position"), F.lit(check_type).alias("check_type"),
                              result.alias("check_result"), F.coalesce(details, _empty()).alias("details"),
                              F.coalesce(applies, F.lit(False)).alias("applies")))
    return (features.select(*K, F.explode(F.array(*items)).alias("v"))
            .filter(F.col("v.applies"))
            .select(*K, "v.position", "v.check_type", "v.check_result", "v.details"))


# --- the checks on their own ---------------------------------------------------------

def version_check(clusters: DataFrame, node_status: DataFrame, catalog: DataFrame, as_of=AS_OF) -> DataFrame:
    """Fail on a node whose version differs from its build tag, else on mixed builds."""
    nodes = scan_nodes(node_status, as_of)
    return _emit(_with(clusters, catalog_features(catalog, as_of), node_features(nodes)), _version())


def protected_timestamp_check(clusters: DataFrame, catalog: DataFrame, as_of=AS_OF) -> DataFrame:
    """Fail on protected-timestamp records more than 25 hours old."""
    return _emit(_with(clusters, catalog_features(catalog, as_of)), _protected_timestamps())


def lb_health_check(clusters: DataFrame, groups: DataFrame) -> DataFrame:
    """Production balancers: skipped without one, failed on an out-of-service member."""
    tagged = tagged_groups(groups)
    feats = group_features(tagged, scan_group_members(groups), scan_lb_members(groups, tagged=tagged))
    return _emit(_with(clusters, feats), _balancer())


def az_balance_check(clusters: DataFrame, instances: DataFrame) -> DataFrame:
    """Live instances are spread equally over the region's three zones."""
    live = live_instances(instances)
    counts = live.groupBy(*K).agg(*[
        F.count_if(F.col("availability_zone") == F.concat(F.col("region"), F.lit(z))).alias(f"n_zone_{z}")
        for z in "abc"])
    return _emit(_with(clusters, counts), _zones())


def zone_config_check(clusters: DataFrame, catalog: DataFrame, as_of=AS_OF,
                      replicas: int = DEFAULT_REPLICAS) -> DataFrame:
    """The default range keeps exactly ``replicas`` replicas (parsed, so 50 is not 5)."""
    return _emit(_with(clusters, catalog_features(catalog, as_of)), _zone_config(replicas))


def backup_schedule_check(clusters: DataFrame, catalog: DataFrame, as_of=AS_OF,
                          expected: int = BACKUP_SCHEDULES) -> DataFrame:
    """Exactly ``expected`` schedules labelled ``backup_schedule`` are ``ACTIVE``."""
    return _emit(_with(clusters, catalog_features(catalog, as_of)), _backups(expected))


def orphan_check(clusters: DataFrame, instances: DataFrame, node_status: DataFrame, catalog: DataFrame,
                 as_of=AS_OF) -> DataFrame:
    """Fail when the live instance count differs from the node count; list orphans."""
    nodes = scan_nodes(node_status, as_of)
    feats = [catalog_features(catalog, as_of), node_features(nodes),
             instance_features(live_instances(instances), nodes)]
    return _emit(_with(clusters, *feats), _orphans())


def changefeed_check(clusters: DataFrame, verdicts: DataFrame, catalog: DataFrame, as_of=AS_OF) -> DataFrame:
    """Fail on any FAIL verdict; readable clusters without feeds get no row."""
    return _emit(_with(clusters, catalog_features(catalog, as_of), feed_features(verdicts)), _feeds())


def member_health_check(clusters: DataFrame, groups: DataFrame) -> DataFrame:
    """Fail on any unhealthy or standby member of the cluster's groups."""
    members = scan_group_members(groups)
    flags = F.array_distinct(F.concat(
        F.collect_list(F.when(F.col("health_status") != "Healthy", F.concat(F.lit("unhealthy:"), "instance_id"))),
        F.collect_list(F.when(F.col("lifecycle_state") == "Standby", F.concat(F.lit("standby:"), "instance_id")))))
    feats = members.groupBy(*K).agg(F.array_sort(flags).alias("member_flags"))
    return _emit(_with(clusters, feats), _members())


def node_liveness_check(clusters: DataFrame, node_status: DataFrame, as_of=AS_OF, threshold_s: int = 300) -> DataFrame:
    """Fail when a node's last heartbeat is more than ``threshold_s`` seconds old."""
    age_us = F.unix_micros(lit_ts(as_of)) - F.unix_micros("updated_at")
    stale = F.when(age_us > threshold_s * 1_000_000, F.col("node_id"))
    nodes = (scan_nodes(node_status, as_of).groupBy(*K)
             .agg(F.array_sort(F.collect_list(stale)).alias("stale")))
    out = clusters.select(*K).join(nodes, on=K, how="left").select(
        *K, F.when(F.col("stale").isNull(), "error").when(F.size("stale") > 0, "fail").otherwise("pass").alias("check_result"),
        _ids_text(F.col("stale")).alias("details"))
    return _verdicts(out, "node_liveness_check")


def backup_recency_check(clusters: DataFrame, job_status: DataFrame, catalog: DataFrame, as_of=AS_OF,
                         max_age_hours: float = 25) -> DataFrame:
    """Fail when the last successful backup finished more than ``max_age_hours`` ago, or never did."""
    done = job_snapshot_as_of(job_status, as_of, ["job_type", "finished"]).filter(
        (F.col("job_type") == "BACKUP") & (F.col("status") == "succeeded") & F.col("finished").isNotNull())
    last = done.groupBy(*K).agg(F.max(F.struct("finished", (-F.col("job_id")).alias("minus_id"))).alias("last"))
    readable = latest_catalog(catalog, as_of).select(*K, F.col("collection_error").isNull().alias("readable"))
    age_us = F.unix_micros(lit_ts(as_of)) - F.unix_micros("last.finished")
    known = F.coalesce("readable", F.lit(False))
    out = _with(clusters, readable, last).select(
        *K, F.when(~known, "error").when(age_us <= int(max_age_hours * 3_600_000_000), "pass").otherwise("fail").alias("check_result"),
        F.when(known & F.col("last").isNotNull(), F.array((-F.col("last.minus_id")).cast("string"))).alias("details"))
    return _verdicts(out, "backup_recency_check")


def volume_mismatch_check(clusters: DataFrame, groups: DataFrame, instances: DataFrame) -> DataFrame:
    """Fail when a member's data volume differs from the cluster's first volume."""
    vols = member_volumes(instances, cluster_members(groups))
    first = (vols.groupBy(*K)
             .agg(F.min(F.struct("instance_id", "volume_id", "size", "iops", "throughput")).alias("ref")))
    differs = ~(F.col("size").eqNullSafe(F.col("ref.size"))
                & F.col("iops").eqNullSafe(F.col("ref.iops"))
                & F.col("throughput").eqNullSafe(F.col("ref.throughput")))
    per = (vols.join(first, on=K)
           .groupBy(*K)
           .agg(F.count("*").alias("n"),
                F.array_sort(F.collect_list(F.when(differs, F.col("volume_id")))).alias("diff")))
    j = clusters.select(*K).join(per, on=K, how="left")
    out = j.select(*K,
                   F.when(F.col("n").isNull(), "skipped")
                    .when(F.size("diff") > 0, "fail").otherwise("pass").alias("check_result"),
                   F.col("diff").alias("details"))
    return _verdicts(out, "volume_mismatch_health_check")


def descriptor_check(text_captures: DataFrame) -> DataFrame:
    """Pass when diagnostics report no problems and nothing reached stderr."""
    diag = text_captures.filter(F.col("source") == "diagnostics")
    no_problems = F.coalesce(F.col("stdout").contains("No problems found"), F.lit(False))
    has_stderr = F.coalesce(F.length(F.regexp_replace("stderr", r"^\s+|\s+$", "")) > 0, F.lit(False))
    per = (diag.groupBy(*K)
           .agg(F.bool_or(no_problems).alias("ok_line"),
                F.bool_or(has_stderr).alias("stderr"),
                F.array_sort(F.array_distinct(F.collect_list(
                    F.when(has_stderr | ~no_problems, F.col("node_id"))))).alias("bad")))
    out = per.select(*K,
                     F.when(F.col("ok_line") & ~F.col("stderr"), "pass").otherwise("fail").alias("check_result"),
                     F.transform("bad", lambda i: i.cast("string")).alias("details"))
    return _verdicts(out, "descriptor_check")
