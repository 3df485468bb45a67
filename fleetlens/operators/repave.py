"""Node-replacement (repave) planning: gates, capacity changes, scale-in
selection, member batches, readiness, range health, decommission groups,
cron copies, balancer refresh, connection drain and hydration.

Every operator returns a plan or a verdict; none changes infrastructure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF, lit_ts
from fleetlens.functions.ranking import rank_within
from fleetlens.schemas import K
from fleetlens.sources import (
    cluster_members,
    scan_group_members,
    scan_instances,
    scan_lb_members,
    scan_nodes,
    scan_scaling_groups,
    scan_store_metrics,
)
from fleetlens.operators.changefeeds import recent_jobs
from fleetlens.operators.fleet import live_instances, node_instances, old_instances, repaves_in_progress

# Capacity changes happen in waves of this many instances (one per zone).
WAVE_SIZE = 3
# Batch sizes for leaving standby and for detaching old instances.
STANDBY_BATCH = 3
DETACH_BATCH = 12
# Minimum group size below which a group's minimum is never lowered.
MIN_GROUP_FLOOR = 2
# Build architecture by instance family.
AMD64_FAMILIES = ("m6i.", "m5.", "r5.")
# A node is quiet when it applies fewer snapshots per second than this.
QUIET_SNAPSHOT_RATE = 0.75
POLL_SECONDS = 60
# SQL connections an old node may still hold and count as drained.
DRAINED_CONNECTIONS = 1
DEFAULT_TIMEOUT_MINUTES = 60


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*K).agg(F.count("*").alias(name))


def capacity_plan(maintenance_runs: DataFrame, groups: DataFrame, node_status: DataFrame,
                  as_of=AS_OF) -> DataFrame:
    """Reject, scale in, or add waves of three, per cluster under repave."""
    runs = repaves_in_progress(maintenance_runs).select(
        *K, F.size("old_instance_ids").alias("old"), F.col("requested_capacity").alias("request"))
    current = _count(cluster_members(groups), "current")
    nodes = _count(scan_nodes(node_status, as_of), "nodes")
    j = runs.join(current, on=K, how="left").join(nodes, on=K, how="left")
    cur = F.coalesce(F.col("current"), F.lit(0))
    no_request = F.col("request").isNull()
    initial = F.when(no_request, F.col("old")).otherwise(cur)
    desired = F.when(no_request, F.col("old") * 2).otherwise(F.col("request"))
    j = j.select(*K, initial.cast("int").alias("initial"), cur.cast("int").alias("current"),
                 desired.cast("int").alias("desired"), F.coalesce(F.col("nodes"), F.lit(0)).alias("_nodes"),
                 no_request.alias("_no_request"))
    divisible = ((F.col("initial") % WAVE_SIZE == 0) & (F.col("desired") % WAVE_SIZE == 0)
                 & (F.col("current") % WAVE_SIZE == 0))
    action = (F.when(F.col("_nodes") != F.col("current"), "reject_count")
              .when(~divisible, "reject_divisible")
              .when(F.col("desired") < F.col("current"), "scale_in")
              .when(F.col("desired") == F.col("current"), "none")
              .otherwise("scale_out"))
    j = j.withColumn("action", action)
    delta = F.when(F.col("action").isin("scale_in", "scale_out"),
                   F.abs(F.col("desired") - F.col("current"))).otherwise(0)
    j = j.withColumn("delta", delta.cast("int"))
    return j.select(*K, "initial", "current", "desired", "action", "delta",
                    F.when(F.col("action") == "scale_out", F.col("delta") / WAVE_SIZE).otherwise(0)
                    .cast("int").alias("waves"),
                    ((F.col("action") == "scale_out") & ~F.col("_no_request")).alias("clears_old"))


def min_capacity_plan(groups: DataFrame, direction: str = "decrease") -> DataFrame:
    """A group's new minimum size when lowering or raising it by one."""
    g = scan_scaling_groups(groups)
    if direction == "decrease":
        new_min = F.when((F.col("min_size") == F.col("desired_capacity")) & (F.col("min_size") > MIN_GROUP_FLOOR),
                         F.col("min_size") - 1).otherwise(F.col("min_size"))
    elif direction == "increase":
        new_min = F.col("min_size") + 1
    else:
        raise ValueError("direction must be 'decrease' or 'increase'")
    return g.select(*K, "group_name", "min_size", "desired_capacity", new_min.cast("int").alias("new_min"),
                    (new_min != F.col("min_size")).alias("changed"))


def scale_in_selection(plan: DataFrame, groups: DataFrame, instances: DataFrame, n: int | None = None) -> DataFrame:
    """Oldest members per zone, ``n div 3`` each and one more for the first ``n mod 3`` zones."""
    if n is None:
        counts = plan.filter(F.col("action") == "scale_in").select(*K, F.col("delta").alias("n"))
    else:
        counts = plan.select(*K).withColumn("n", F.lit(n))
    counts = counts.filter(F.col("n") > 0)
    launch = scan_instances(instances).select("instance_id", "launch_time")
    members = (cluster_members(groups).select(*K, "instance_id", "availability_zone")
               .join(counts, on=K)
               .join(launch, on="instance_id", how="left"))
    zone_index = (F.when(F.col("availability_zone") == F.concat(F.col("region"), F.lit("a")), 0)
                  .when(F.col("availability_zone") == F.concat(F.col("region"), F.lit("b")), 1)
                  .when(F.col("availability_zone") == F.concat(F.col("region"), F.lit("c")), 2))
    members = members.withColumn("zone_index", zone_index).filter(F.col("zone_index").isNotNull())
    quota = F.floor(F.col("n") / WAVE_SIZE) + F.when(F.col("zone_index") < F.col("n") % WAVE_SIZE, 1).otherwise(0)
    ranked = rank_within(members, K + ["availability_zone"],
                         [F.col("launch_time").asc_nulls_last(), F.col("instance_id")], "zone_rank") \
        .filter(F.col("zone_rank") <= quota)
    return ranked.select(*K, "instance_id", "availability_zone", F.col("zone_rank").cast("int"))


def member_batches(maintenance_runs: DataFrame, groups: DataFrame, phase: str = "standby") -> DataFrame:
    """Standby members in threes, or old members to detach in twelves."""
    runs = repaves_in_progress(maintenance_runs)
    members = cluster_members(groups)
    if phase == "standby":
        picked = (scan_group_members(groups).filter(F.col("lifecycle_state") == "Standby")
                  .select(*K, "instance_id").distinct().join(runs.select(*K), on=K, how="left_semi"))
        size = STANDBY_BATCH
    elif phase == "detach":
        picked = members.select(*K, "instance_id").join(old_instances(runs), on=K + ["instance_id"], how="inner")
        size = DETACH_BATCH
    else:
        raise ValueError("phase must be 'standby' or 'detach'")
    batched = rank_within(picked, K, ["instance_id"], "_pos") \
        .withColumn("batch", (F.floor((F.col("_pos") - 1) / size) + 1).cast("int"))
    return (batched.groupBy(*K, "batch")
            .agg(F.array_sort(F.collect_list("instance_id")).alias("instance_ids"))
            .select(*K, F.lit(phase).alias("phase"), "batch", "instance_ids"))


def scale_out_readiness(maintenance_runs: DataFrame, groups: DataFrame) -> DataFrame:
    """Grown by the right number of unseen, in-service members."""
    runs = repaves_in_progress(maintenance_runs)
    before = old_instances(runs).withColumn("_before", F.lit(True))
    members = cluster_members(groups).join(runs.select(*K), on=K, how="left_semi")
    flagged = members.join(before, on=K + ["instance_id"], how="left")
    is_new = F.col("_before").isNull()
    per = (flagged.groupBy(*K)
           .agg(F.count("*").alias("n_members"),
                F.array_sort(F.collect_list(F.when(is_new, F.col("instance_id")))).alias("new_ids"),
                F.count_if(is_new & (F.col("lifecycle_state") == "InService")).alias("new_in_service")))
    j = runs.select(*K, F.size("old_instance_ids").alias("n_before")).join(per, on=K, how="left")
    growth = (F.coalesce(F.col("n_members"), F.lit(0)) - F.col("n_before")).cast("int")
    return j.select(*K, F.coalesce(F.col("new_ids"), F.array().cast("array<string>")).alias("new_ids"),
                    growth.alias("growth"),
                    ((growth > 0) & (F.coalesce(F.col("new_in_service"), F.lit(0)) == growth)).alias("ready"))


def group_az_distribution(groups: DataFrame) -> DataFrame:
    """Whether a group's members occupy exactly three zones in equal numbers."""
    g = scan_scaling_groups(groups).select(*K, "group_name")
    per_zone = (scan_group_members(groups).filter(F.col("availability_zone").isNotNull())
                .groupBy("group_name", "availability_zone").agg(F.count("*").alias("n")))
    per_group = (per_zone.groupBy("group_name")
                 .agg(F.count("*").alias("zone_count"), F.min("n").alias("lo"), F.max("n").alias("hi")))
    j = g.join(per_group, on="group_name", how="left")
    zones = F.coalesce(F.col("zone_count"), F.lit(0)).cast("int")
    return j.select(*K, "group_name", zones.alias("zone_count"),
                    ((zones == 3) & (F.col("lo") == F.col("hi"))).alias("balanced"))


_RANGE_COLS = ["replicas", "overreplicated", "unavailable", "underreplicated"]


def node_range_totals(node_status: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per node: store count and the sums of its stores' counters."""
    stores = scan_store_metrics(node_status, as_of)
    return (stores.groupBy(*K, "node_id")
            .agg(F.count("*").alias("store_count"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                   for c in _RANGE_COLS + ["applied_snapshots"]]))


def range_health(node_status: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per cluster: range counters over all stores; unhealthy on any range problem."""
    totals = node_range_totals(node_status, as_of)
    per = (totals.groupBy(*K)
           .agg(F.count("*").alias("node_count"),
                *[F.sum(c).cast("bigint").alias(c) for c in _RANGE_COLS]))
    return per.withColumn("unhealthy", (F.col("overreplicated") + F.col("unavailable")
                                        + F.col("underreplicated")) > 0)


# Preflight flags, in report order.
PREFLIGHT_FLAGS = ("backup_running", "restore_running", "schema_change_running", "ttl_running",
                   "member_not_in_service", "paused_feed", "unhealthy_ranges")


def preflight_gate(clusters: DataFrame, job_status: DataFrame, groups: DataFrame, node_status: DataFrame,
                   as_of=AS_OF) -> DataFrame:
    """All seven repave blockers per cluster, each computed; ready when none holds."""
    jobs = recent_jobs(job_status, as_of, fields=["status"])
    running = F.col("status") == "running"
    job_flags = (jobs.groupBy(*K).agg(
        F.bool_or(running & (F.col("job_type") == "BACKUP")).alias("backup_running"),
        F.bool_or(running & (F.col("job_type") == "RESTORE")).alias("restore_running"),
        F.bool_or(running & (F.col("job_type") == "SCHEMA CHANGE")).alias("schema_change_running"),
        F.bool_or(running & (F.col("job_type") == "ROW LEVEL TTL")).alias("ttl_running"),
        F.bool_or((F.col("job_type") == "CHANGEFEED") & (F.col("status") == "paused")).alias("paused_feed")))
    member_flag = (scan_group_members(groups).groupBy(*K)
                   .agg(F.bool_or(~F.col("lifecycle_state").eqNullSafe("InService")).alias("member_not_in_service")))
    range_flag = range_health(node_status, as_of).select(*K, F.col("unhealthy").alias("unhealthy_ranges"))
    j = (clusters.select(*K).join(job_flags, on=K, how="left").join(member_flag, on=K, how="left")
         .join(range_flag, on=K, how="left"))
    flags = [F.coalesce(F.col(f), F.lit(False)).alias(f) for f in PREFLIGHT_FLAGS]
    out = j.select(*K, *flags)
    blocked = F.lit(False)
    for f in PREFLIGHT_FLAGS:
        blocked = blocked | F.col(f)
    return out.withColumn("ready", ~blocked)


def decommission_batches(generations: DataFrame, node_status: DataFrame, as_of=AS_OF) -> DataFrame:
    """Old nodes grouped by major version, with the host node and the range block."""
    old = generations.filter(F.col("generation") == "old").select(*K, "node_id")
    nodes = scan_nodes(node_status, as_of).select(*K, "node_id", "server_version")
    old = old.join(nodes, on=K + ["node_id"])
    blocked = range_health(node_status, as_of).select(*K, F.col("unhealthy").alias("_unhealthy"))
    host = F.max("_highest").over(Window.partitionBy(*K))
    return (old.groupBy(*K, F.col("server_version").alias("major_version"))
            .agg(F.array_sort(F.collect_list("node_id")).alias("node_ids"), F.max("node_id").alias("_highest"))
            .withColumn("host_node_id", host)
            .join(blocked, on=K, how="left")
            .select(*K, "major_version", "node_ids", "host_node_id",
                    F.coalesce(F.col("_unhealthy"), F.lit(False)).alias("blocked")))


def upgrade_plan(maintenance_runs: DataFrame, node_status: DataFrame, instances: DataFrame,
                 as_of=AS_OF) -> DataFrame:
    """Rolling upgrade order of every node in clusters with a running upgrade."""
    upgrades = maintenance_runs.filter(F.col("operation_type") == "upgrade")
    order = F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("created_at"))
    runs = (upgrades.groupBy("run_id")
            .agg(F.max_by(F.struct(*K, "status", "target_version"), order).alias("r"))
            .select("run_id", "r.*")
            .filter(F.col("status") == "running")
            .withColumn("target_version", F.regexp_replace(F.trim(F.col("target_version")), "^V", "v")))
    nodes = scan_nodes(node_status, as_of).join(runs.select(*K).distinct(), on=K, how="left_semi")
    matched = node_instances(nodes.select(*K, "node_id", "host"), live_instances(instances))
    arch = F.when(F.col("instance_type").isNull(), F.lit(None).cast("string"))
    family = F.lit(False)
    for fam in AMD64_FAMILIES:
        family = family | F.col("instance_type").contains(fam)
    arch = arch.when(family, "amd64").otherwise("arm64")
    plan = (runs.join(nodes.select(*K, "node_id", "build_tag"), on=K)
            .join(matched.select(*K, "node_id", "instance_type"), on=K + ["node_id"], how="left"))
    return rank_within(plan, ["run_id"], ["node_id"], "step").select(*K, "run_id", "step", "node_id",
                       arch.alias("arch"), "target_version",
                       (~F.col("build_tag").eqNullSafe(F.col("target_version"))).alias("needs_upgrade"))


def cron_target_node(generations: DataFrame) -> DataFrame:
    """The lowest-id new node of each cluster that has old nodes (NULL if none)."""
    return (generations.groupBy(*K)
            .agg(F.count_if(F.col("generation") == "old").alias("n_old"),
                 F.min(F.when(F.col("generation") == "new", F.col("node_id"))).alias("node_id"))
            .filter(F.col("n_old") > 0)
            .select(*K, "node_id"))


def _latest_captures(text_captures: DataFrame, sources) -> DataFrame:
    caps = text_captures.filter(F.col("source").isin(list(sources)) & F.col("node_id").isNotNull())
    return (caps.groupBy(*K, "node_id", "source")
            .agg(F.max_by(F.struct("stdout", "stderr"), F.struct("captured_at", "capture_id")).alias("c"))
            .select(*K, "node_id", "source", "c.stdout", "c.stderr")
            .filter(F.col("stdout").isNotNull() & F.coalesce(F.length("stderr") == 0, F.lit(True))))


def cron_merge_plan(generations: DataFrame, text_captures: DataFrame) -> DataFrame:
    """Cron lines and scripts of old nodes that the cron target node lacks.

    A target without a usable capture, as a fresh node has none, lacks them all.
    """
    targets = cron_target_node(generations).filter(F.col("node_id").isNotNull()) \
        .withColumnRenamed("node_id", "target_node")
    caps = _latest_captures(text_captures, ("crontab", "scripts"))
    lines = (caps.select(*K, "node_id", "source", F.explode(F.split("stdout", "\n")).alias("raw"))
             .withColumn("item", F.when(F.col("source") == "crontab", F.regexp_replace("raw", r"\s+$", ""))
                         .otherwise(F.regexp_replace("raw", r"^\s+|\s+$", "")))
             .filter(F.when(F.col("source") == "crontab",
                            (F.col("item") != "") & ~F.col("item").rlike(r"^\s*#"))
                     .otherwise(F.col("item").contains(".sh")))
             .withColumn("kind", F.when(F.col("source") == "crontab", "cron").otherwise("script")))
    old = generations.filter(F.col("generation") == "old").select(*K, "node_id")
    old_items = lines.join(old, on=K + ["node_id"], how="left_semi").select(*K, "kind", "item").distinct()
    have = (lines.join(targets, on=K).filter(F.col("node_id") == F.col("target_node"))
            .select(*K, "kind", "item").distinct())
    return (old_items.join(have, on=K + ["kind", "item"], how="left_anti").join(targets, on=K)
            .select(*K, "target_node", "kind", "item"))


def lb_refresh_plan(maintenance_runs: DataFrame, groups: DataFrame, observed: DataFrame | None = None) -> DataFrame:
    """Register new members and deregister present ones, for production repaves.

    ``observed`` (``K, instance_ids``) holds balancer members read again after
    the refresh. A cluster in it has ``converged`` when these are exactly the
    new members; for all others ``converged`` is null.
    """
    runs = repaves_in_progress(maintenance_runs).filter(F.col("deployment_env") != "staging")
    members = (scan_group_members(groups).select(*K, "instance_id").distinct()
               .join(runs.select(*K), on=K, how="left_semi"))
    present = (scan_lb_members(groups).filter(F.col("instance_id").isNotNull())
               .select(*K, "instance_id").distinct()
               .join(runs.select(*K), on=K, how="left_semi"))
    old = old_instances(runs)
    new = members.join(present, on=K + ["instance_id"], how="left_anti") \
        .join(old, on=K + ["instance_id"], how="left_anti")
    conv = new.groupBy(*K).agg(F.array_sort(F.collect_list("instance_id")).alias("_new"))
    if observed is None:
        conv = conv.select(*K, F.lit(None).cast("boolean").alias("converged"))
    else:
        seen = observed.select(*K, F.explode("instance_ids").alias("instance_id")).groupBy(*K).agg(
            F.array_sort(F.collect_set("instance_id")).alias("_seen"))
        read = observed.select(*K, F.lit(True).alias("_read")).distinct().join(seen, on=K, how="left")
        conv = conv.join(read, on=K, how="left").select(
            *K, F.when(F.col("_read"), F.col("_new").eqNullSafe(F.col("_seen"))).alias("converged"))
    rows = (new.withColumn("action", F.lit("register"))
            .unionByName(present.withColumn("action", F.lit("deregister"))))
    return rows.join(conv, on=K).select(*K, "instance_id", "action", "converged")


def _first_minutes(per_minute: DataFrame, timeout_minutes: int | None) -> DataFrame:
    """The rows in the given number of minutes from each cluster's first poll; all without a limit."""
    if timeout_minutes is None:
        return per_minute
    first = F.min("minute").over(Window.partitionBy(*K))
    return (per_minute.withColumn("_end", first + F.expr(f"INTERVAL {int(timeout_minutes)} MINUTES"))
            .filter(F.col("minute") < F.col("_end")).drop("_end"))


def _first_or_timeout(per_minute: DataFrame, done_col: str, done_name: str) -> DataFrame:
    """Outcome per cluster: the first minute with ``done_col``, else the last minute."""
    return (per_minute.groupBy(*K)
            .agg(F.min(F.when(F.col(done_col), F.col("minute"))).alias("_done_at"),
                 F.max_by(F.col("pending"), F.col("minute")).alias("_last_pending"),
                 F.max("minute").alias("_last"))
            .select(*K,
                    F.when(F.col("_done_at").isNotNull(), done_name).otherwise("timeout").alias("outcome"),
                    F.coalesce(F.col("_done_at"), F.col("_last")).alias("poll_minute"),
                    F.when(F.col("_done_at").isNotNull(), F.array().cast("array<bigint>"))
                     .otherwise(F.array_sort(F.col("_last_pending"))).alias("pending")))


def connection_drain(generations: DataFrame, node_status: DataFrame, as_of=AS_OF,
                     timeout_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """First poll minute at which every old node holds at most one SQL connection."""
    old = generations.filter(F.col("generation") == "old").select(*K, "node_id")
    old_sets = old.groupBy(*K).agg(F.array_sort(F.collect_list("node_id")).alias("_old_ids"))
    # Every node's polls count as minutes; only those of old nodes can be drained.
    polls = (node_status.filter(F.col("observed_at") <= lit_ts(as_of))
             .join(old_sets.select(*K), on=K, how="left_semi")
             .join(old.withColumn("_old", F.lit(True)), on=K + ["node_id"], how="left"))
    drained = F.when(F.col("_old") & (F.col("sql_conns") <= DRAINED_CONNECTIONS), F.col("node_id"))
    per_minute = (polls.groupBy(*K, F.date_trunc("minute", "observed_at").alias("minute"))
                  .agg(F.collect_set(drained).alias("_ok")))
    per_minute = (_first_minutes(per_minute, timeout_minutes).join(old_sets, on=K)
                  .withColumn("pending", F.array_except("_old_ids", "_ok"))
                  .withColumn("drained", F.size("pending") == 0))
    return _first_or_timeout(per_minute, "drained", "drained")


def hydration_progress(generations: DataFrame, node_status: DataFrame, as_of=AS_OF,
                       timeout_minutes: int | None = None) -> DataFrame:
    """When new nodes stop receiving snapshots quickly, or a timeout with those still hydrating.

    Every node's polls count as minutes of its cluster; only those of new nodes
    can be quiet. With ``timeout_minutes`` only that many minutes from a
    cluster's first poll count.
    """
    new = generations.filter(F.col("generation") == "new").select(*K, "node_id")
    new_sets = new.groupBy(*K).agg(F.array_sort(F.collect_list("node_id")).alias("_new_ids"))
    counter = F.aggregate(F.transform("stores", lambda s: F.coalesce(
        F.try_element_at(s["metrics"], F.lit("range.snapshots.applied-initial")), F.lit(0.0))),
        F.lit(0.0), lambda acc, x: acc + x)
    polls = (node_status.filter(F.col("observed_at") <= lit_ts(as_of))
             .join(new_sets.select(*K), on=K, how="left_semi")
             .join(new.withColumn("_new", F.lit(True)), on=K + ["node_id"], how="left")
             .select(*K, "node_id", "observed_at", F.when(F.col("_new"), counter).alias("counter"))
             .dropDuplicates(K + ["node_id", "observed_at"]))
    w = Window.partitionBy(*K, "node_id").orderBy("observed_at")
    polls = polls.withColumn("quiet", (F.col("counter") - F.lag("counter", 1, 0.0).over(w)) / POLL_SECONDS
                             < QUIET_SNAPSHOT_RATE)
    per_minute = (polls.groupBy(*K, F.date_trunc("minute", "observed_at").alias("minute"))
                  .agg(F.collect_set(F.when(F.col("quiet"), F.col("node_id"))).alias("_quiet")))
    per_minute = (_first_minutes(per_minute, timeout_minutes).join(new_sets, on=K)
                  .withColumn("pending", F.array_except("_new_ids", "_quiet"))
                  .withColumn("all_quiet", F.size("pending") == 0))
    wm = Window.partitionBy(*K).orderBy("minute")
    per_minute = per_minute.withColumn(
        "done", F.col("all_quiet") & F.coalesce(F.lag("all_quiet").over(wm), F.lit(False)))
    return _first_or_timeout(per_minute, "done", "done")
