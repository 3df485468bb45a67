"""Cluster identity, live instances and the instance/node correspondence,
plus the state of repaves in progress.

Instances and nodes are matched on the cluster key and the private address
(instance ``private_ip`` equals node ``host``). All matching is an
equi-join on ``K`` plus the address, followed by a ``min`` for the
lowest-id rule, so no per-cluster loop or nested scan is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF
from fleetlens.schemas import K
from fleetlens.sources import fleet_clusters, scan_instances, scan_nodes

# Instance states that no longer count as part of a cluster.
GONE_STATES = ("terminated", "shutting-down")
# Length limit of a load-balancer name.
LB_NAME_LENGTH = 32


def cluster_identity(groups: DataFrame, hyphenate=()) -> DataFrame:
    """The names other systems use for each cluster."""
    clusters = fleet_clusters(groups)
    name = F.col("cluster_name")
    hyphen_name = F.regexp_replace(name, "_", "-")
    listed = F.lit(False)
    for entry in hyphenate:
        listed = listed | name.startswith(entry)
    display = F.concat(hyphen_name, F.lit("-"), F.col("deployment_env"))
    return clusters.select(
        *K,
        F.when(listed, hyphen_name).otherwise(name).alias("canonical_name"),
        F.concat(name, F.lit("_"), F.col("deployment_env")).alias("tag"),
        display.alias("display_name"),
        F.substring(display, 1, LB_NAME_LENGTH).alias("lb_name"),
        name.alias("credential_tag"),
    )


def live_instances(instances: DataFrame) -> DataFrame:
    """Cluster instances that are still live; stopped ones count as live."""
    return scan_instances(instances).filter(~F.col("state").isin(list(GONE_STATES)))


def map_instances_to_nodes(live: DataFrame, nodes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each live instance with the lowest node id whose host is its private address.

    ``keep`` names further instance columns to carry through.
    """
    hosts = nodes.select(*K, F.col("host").alias("private_ip"), "node_id")
    return (live.select(*K, "instance_id", "private_ip", *keep).join(hosts, on=K + ["private_ip"], how="left")
            .groupBy(*K, "instance_id", "private_ip", *keep)
            .agg(F.min("node_id").alias("node_id")))


def instance_node_map(instances: DataFrame, node_status: DataFrame, as_of=AS_OF) -> DataFrame:
    """Each live instance with the lowest node id running on its address."""
    return map_instances_to_nodes(live_instances(instances), scan_nodes(node_status, as_of))


def node_instances(nodes: DataFrame, live: DataFrame) -> DataFrame:
    """Each node with the lowest live instance id on its host; unmatched nodes drop."""
    hosts = live.select(*K, F.col("private_ip").alias("host"), "instance_id", "instance_type")
    return (nodes.join(hosts, on=K + ["host"], how="inner")
            .groupBy(*K, "node_id")
            .agg(F.min(F.struct("instance_id", "instance_type")).alias("i"))
            .select(*K, "node_id", F.col("i.instance_id").alias("instance_id"),
                    F.col("i.instance_type").alias("instance_type")))


def _latest_by(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    order = F.struct(F.col("created_at"), F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("run_id"))
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*fields), order).alias("r"))
            .select(*keys, "r.*"))


_RUN_FIELDS = ["run_id", "account", "status", "created_at", "updated_at",
               "requested_capacity", "target_version", "old_instance_ids"]


def latest_repaves(maintenance_runs: DataFrame) -> DataFrame:
    """Each cluster's latest repave entry (by created_at, updated_at nulls first, run_id)."""
    repaves = maintenance_runs.filter(F.col("operation_type") == "repave")
    return _latest_by(repaves, K, _RUN_FIELDS)


def repaves_in_progress(maintenance_runs: DataFrame) -> DataFrame:
    """Clusters whose latest repave entry is still running, with the old set.

    ``old_instance_ids`` is never NULL here: a missing set means nothing to retire.
    """
    return (latest_repaves(maintenance_runs)
            .filter(F.col("status") == "running")
            .withColumn("old_instance_ids",
                        F.coalesce(F.col("old_instance_ids"), F.array().cast("array<string>"))))


def old_instances(repaves: DataFrame) -> DataFrame:
    """The saved old set as rows ``K, instance_id`` (one per id)."""
    return (repaves.select(*K, F.explode("old_instance_ids").alias("instance_id"))
            .dropDuplicates(K + ["instance_id"]))


def replacement_nodes(maintenance_runs: DataFrame, instances: DataFrame, node_status: DataFrame,
                      as_of=AS_OF) -> DataFrame:
    """Nodes of clusters under repave, labelled ``old`` or ``new``.

    The old set is exploded into rows and joined, rather than probed with
    ``array_contains``, so a large saved set costs a join and not a scan
    per node.
    """
    repaves = repaves_in_progress(maintenance_runs)
    nodes = scan_nodes(node_status, as_of).join(repaves.select(*K), on=K, how="left_semi")
    matched = node_instances(nodes.select(*K, "node_id", "host"), live_instances(instances))
    old = old_instances(repaves).withColumn("_old", F.lit(True))
    return (matched.join(old, on=K + ["instance_id"], how="left")
            .select(*K, "node_id", "instance_id",
                    F.when(F.col("_old"), "old").otherwise("new").alias("generation")))


def under_maintenance(maintenance_runs: DataFrame) -> DataFrame:
    """``K`` of clusters with a run of any kind whose latest entry says that it is running."""
    return (maintenance_runs.groupBy(*K, "run_id").agg(F.max(F.struct("updated_at", "status")).alias("r"))
            .filter(F.col("r.status") == "running").select(*K).distinct())
