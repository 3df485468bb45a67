"""Availability-zone exclusion config and node discovery.

A cluster's exclusion config is a list of ``(azs, nodes, is_valid)``
elements. A node is excluded when a valid element names its id or its zone.
Membership is tested by exploding the small config arrays and joining,
not by scanning arrays per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF, epoch
from fleetlens.schemas import K
from fleetlens.sources import latest_catalog, scan_nodes

# Seconds subtracted from a heartbeat age, and the age unit in seconds.
HEARTBEAT_GRACE_S = 3
AGE_UNIT_S = 10
CLEAR_WORDS = ("none", "None", "")


def current_exclusions(catalog: DataFrame, as_of=AS_OF) -> DataFrame:
    """``K, exclusions`` from each cluster's latest successful collection."""
    return latest_catalog(catalog, as_of, readable_only=True).select(*K, "exclusions")


def _excluded_keys(config: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid = (config.select(*K, F.explode("exclusions").alias("e"))
             .filter(F.col("e.is_valid") == F.lit(True)))
    by_node = valid.select(*K, F.explode("e.nodes").alias("node_id")).distinct()
    by_zone = valid.select(*K, F.explode("e.azs").alias("availability_zone")).distinct()
    return by_node, by_zone


def discover_nodes(node_status: DataFrame, config: DataFrame, as_of=AS_OF) -> DataFrame:
    """Each cluster's freshest nodes with address, port, zone and exclusion."""
    now_us = epoch(as_of) * 1000000
    nodes = scan_nodes(node_status, as_of)
    age_s = (F.lit(now_us) - F.unix_micros("updated_at") - F.lit(HEARTBEAT_GRACE_S * 1000000)) / F.lit(1e6)
    aged = nodes.withColumn("age", F.greatest(F.lit(0), F.bround(age_s / AGE_UNIT_S, 0).cast("bigint")))
    youngest = aged.groupBy(*K).agg(F.min("age").alias("_min_age"))
    fresh = aged.join(youngest, on=K).filter(F.col("age") == F.col("_min_age"))
    by_node, by_zone = _excluded_keys(config)
    out = (fresh
           .withColumn("ip_address", F.col("host"))
           .withColumn("port", F.col("port").cast("string"))
           .join(by_node.withColumn("_n", F.lit(True)), on=K + ["node_id"], how="left")
           .join(by_zone.withColumn("_z", F.lit(True)), on=K + ["availability_zone"], how="left"))
    return out.select(*K, "node_id", "age", "ip_address", "port", "availability_zone",
                      (F.coalesce(F.col("_n"), F.lit(False)) | F.coalesce(F.col("_z"), F.lit(False)))
                      .alias("excluded"))


def _default_element():
    return F.array(F.struct(F.array().cast("array<string>").alias("azs"),
                                    F.array().cast("array<bigint>").alias("nodes"),
                                    F.lit(True).alias("is_valid")))


def requested_zones(requests: DataFrame) -> DataFrame:
    """The requests with their zones as a sorted set ``_azs``, and whether they are ``rejected``.

    A request that clears the exclusions has no zones; one that names a zone outside its region is rejected.
    """
    parts = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.split(F.coalesce(F.col("zones"), F.lit("")), ","), lambda p: F.trim(p)),
        lambda p: p != "")))
    allowed = F.array(*[F.concat(F.col("region"), F.lit(s)) for s in ("a", "b", "c")])
    clears = F.trim(F.coalesce(F.col("zones"), F.lit(""))).isin(list(CLEAR_WORDS))
    return (requests.withColumn("_azs", F.when(clears, F.array().cast("array<string>")).otherwise(parts))
            .withColumn("rejected", ~clears & (F.size(F.array_except("_azs", allowed)) > 0)))


def update_exclusions(catalog: DataFrame, requests: DataFrame, as_of=AS_OF) -> DataFrame:
    """Apply zone requests to each requested cluster's config; unknown zones reject."""
    config = current_exclusions(catalog, as_of)
    req = requested_zones(requests.select(*K, "zones"))
    seeded = F.when(F.coalesce(F.size("exclusions"), F.lit(0)) == 0, _default_element()).otherwise(F.col("exclusions"))
    j = req.join(config, on=K, how="left").withColumn("exclusions", seeded)
    return (j.select(*K, "_azs", "rejected", F.posexplode("exclusions").alias("position", "e"))
            .select(*K, F.col("position").cast("int").alias("position"),
                    F.when(~F.col("rejected") & (F.col("e.is_valid") == F.lit(True)), F.col("_azs"))
                     .otherwise(F.col("e.azs")).alias("azs"),
                    F.col("e.nodes").alias("nodes"), F.col("e.is_valid").alias("is_valid"), "rejected"))


def updated_config(catalog: DataFrame, updates: DataFrame, as_of=AS_OF) -> DataFrame:
    """The whole exclusion config after updates: requested clusters take the new
    elements unless rejected, every other cluster keeps its current config."""
    accepted = (updates.filter(~F.col("rejected"))
                .groupBy(*K).agg(F.array_sort(F.collect_list(F.struct("position", "azs", "nodes", "is_valid")))
                                 .alias("_new")))
    current = current_exclusions(catalog, as_of)
    merged = current.join(accepted, on=K, how="full")
    new_elems = F.transform("_new", lambda e: F.struct(e["azs"].alias("azs"), e["nodes"].alias("nodes"),
                                                       e["is_valid"].alias("is_valid")))
    return merged.select(*K, F.when(F.col("_new").isNotNull(), new_elems).otherwise(F.col("exclusions"))
                         .alias("exclusions"))
