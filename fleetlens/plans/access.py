"""User provisioning and the exclusion-config update, end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF
from fleetlens.schemas import K
from fleetlens.sinks.store import publish_version
from fleetlens.sources import FleetTables, user_request_rejects, user_requests
from fleetlens.operators.access import (
    credential_lookup,
    default_policy,
    missing_users,
    register_users,
    role_grants,
)
from fleetlens.operators.exclusions import discover_nodes, update_exclusions, updated_config


def user_provisioning(t: FleetTables, out_dir: str | None = None, as_of=AS_OF, account: str | None = None,
                      policy: DataFrame | None = None) -> DataFrame:
    """Parse manifests, find missing users, plan their grants and register them.

    Rejected lines go to a quarantine table; the new registry is written as
    a new version. Nothing is executed against a database.
    """
    policy = policy if policy is not None else default_policy(t.spark)
    requests = user_requests(t.text_captures)
    missing = missing_users(requests, t.user_registry, account).checkpoint(eager=True)
    creds = credential_lookup(missing, t.credential_tags)
    registry = register_users(t.user_registry, missing, creds, as_of)
    if out_dir:
        publish_version(t.spark, user_request_rejects(t.text_captures), f"{out_dir}/rejected_lines")
        publish_version(t.spark, registry.drop("is_new"), f"{out_dir}/user_registry")
    grants = role_grants(missing, policy).groupBy(*K, "role_name").agg(F.count("*").alias("grant_count"))
    types = missing.filter(~F.col("key_conflict")).select(*K, "role_name", "user_type")
    return (registry.filter("is_new")
            .join(types, on=K + ["role_name"], how="left")
            .join(grants, on=K + ["role_name"], how="left")
            .select(*K, "account", "database_name", "role_name", "user_type", "certificate_path",
                    F.coalesce(F.col("grant_count"), F.lit(0)).cast("bigint").alias("grant_count")))


def az_exclusion_update(t: FleetTables, requests: DataFrame, out_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Apply zone-exclusion requests, then list freshest nodes under the new config."""
    updates = update_exclusions(t.catalog_snapshots, requests, as_of)
    config = updated_config(t.catalog_snapshots, updates, as_of)
    if out_dir:
        publish_version(t.spark, config, f"{out_dir}/exclusions")
    rejected = updates.groupBy(*K).agg(F.bool_or("rejected").alias("rejected"))
    return (discover_nodes(t.node_status, config, as_of)
            .join(rejected, on=K, how="left")
            .withColumn("rejected", F.coalesce(F.col("rejected"), F.lit(False))))
