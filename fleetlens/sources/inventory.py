"""Scans of the cloud inventory exports: scaling groups, members, instances,
volumes and load-balancer members, plus the fleet's cluster catalog.

Cluster membership always comes from the ``db_cluster`` tag, whose value is
``<cluster_name>_<deployment_env>``; groups and instances of other services
carry no such tag and are dropped at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import cluster_from_tag, tag_value
from fleetlens.schemas import K

# Volume types whose size and performance are compared across a cluster.
CHECKED_VOLUME_TYPES = ("gp2", "io1", "io2", "st1", "sc1")
# Size in GiB of the boot volume every instance carries.
BOOT_VOLUME_SIZE = 8


def _with_cluster_key(df: DataFrame) -> DataFrame:
    value = tag_value("tags")
    name, env = cluster_from_tag(value)
    return (df.filter(value.contains("_"))
              .withColumn("cluster_name", name)
              .withColumn("deployment_env", env))


def tagged_groups(groups: DataFrame) -> DataFrame:
    """One row per tagged group (export copies collapse), with ``K`` added."""
    return _with_cluster_key(groups).dropDuplicates(["group_name"])


def scan_scaling_groups(groups: DataFrame) -> DataFrame:
    """One row per database-cluster scaling group with its sizes."""
    return tagged_groups(groups).select(
        *K, "group_name", "min_size", "max_size", "desired_capacity",
        F.coalesce(F.size("instances"), F.lit(0)).cast("int").alias("member_count"),
        F.col("balancer").isNotNull().alias("has_balancer"),
        "captured_at",
    )


def scan_group_members(groups: DataFrame) -> DataFrame:
    """One row per (group, member instance) of the tagged groups."""
    members = (tagged_groups(groups)
               .select(*K, "group_name", F.explode("instances").alias("m"))
               .select(*K, "group_name", "m.*"))
    return (members.groupBy(*K, "group_name", "instance_id")
            .agg(F.min(F.struct("availability_zone", "health_status", "lifecycle_state")).alias("s"))
            .select(*K, "group_name", "instance_id", "s.*"))


def cluster_members(groups: DataFrame) -> DataFrame:
    """Distinct member instances per cluster; an instance in two groups counts once."""
    return (scan_group_members(groups)
            .groupBy(*K, "instance_id")
            .agg(F.min(F.struct("availability_zone", "health_status", "lifecycle_state")).alias("s"))
            .select(*K, "instance_id", "s.*"))


def scan_lb_members(groups: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """Balancer members per tagged group; an empty balancer gives one NULL row."""
    exploded = ((tagged if tagged is not None else tagged_groups(groups))
                .filter(F.col("balancer").isNotNull())
                .select(*K, "group_name", F.col("balancer.name").alias("lb_name"),
                        F.explode_outer("balancer.members").alias("m"))
                .select(*K, "group_name", "lb_name",
                        F.col("m.instance_id").alias("instance_id"), F.col("m.state").alias("state")))
    return (exploded.groupBy(*K, "group_name", "lb_name", "instance_id")
            .agg(F.min("state").alias("state")))


def _tagged_instances(instances: DataFrame) -> DataFrame:
    return _with_cluster_key(instances).dropDuplicates(["instance_id"])


def scan_instances(instances: DataFrame) -> DataFrame:
    """One row per instance that belongs to a database cluster, in every state."""
    return _tagged_instances(instances).select(
        *K, "instance_id", "state", "private_ip", "launch_time",
        "instance_type", "availability_zone", "captured_at")


def scan_volumes(instances: DataFrame, types=CHECKED_VOLUME_TYPES) -> DataFrame:
    """Data volumes of cluster instances of the checked types, boot volumes excluded."""
    return _data_volumes(_tagged_instances(instances), types)


def member_volumes(instances: DataFrame, members: DataFrame, types=CHECKED_VOLUME_TYPES) -> DataFrame:
    """Data volumes of tagged instances that are group members; the cluster is the group's."""
    rows = _tagged_instances(instances).select("instance_id", "volumes")
    return _data_volumes(rows.join(members.select(*K, "instance_id").distinct(), on="instance_id"), types)


def _data_volumes(instances: DataFrame, types) -> DataFrame:
    vols = (instances.select(*K, "instance_id", F.explode("volumes").alias("v"))
            .select(*K, "instance_id", "v.volume_id", "v.volume_type", "v.size", "v.iops", "v.throughput"))
    return vols.filter(F.col("volume_type").isin(list(types))
                       & ~F.col("size").eqNullSafe(F.lit(BOOT_VOLUME_SIZE)))


def fleet_clusters(groups: DataFrame) -> DataFrame:
    """The fleet's clusters, one row per ``K``, named from their group names.

    The cluster name is the part of a tagged group's name before
    ``_<deployment_env>-``; groups whose name lacks it are dropped.
    """
    named = (groups.select("group_name", "region", tag_value("tags").alias("v"))
             .filter(F.col("v").isNotNull())
             .withColumn("deployment_env", F.substring_index(F.col("v"), "_", -1))
             .withColumn("marker", F.concat(F.lit("_"), F.col("deployment_env"), F.lit("-")))
             .filter(F.col("group_name").contains(F.col("marker")))
             .withColumn("cluster_name", F.expr("substring(group_name, 1, instr(group_name, marker) - 1)")))
    return named.groupBy(*K).agg(F.countDistinct("group_name").alias("group_count"))


def cluster_catalog(groups: DataFrame) -> DataFrame:
    """``fleet_clusters`` sorted by ``K``, as listed to operators."""
    return fleet_clusters(groups).orderBy(*K)
