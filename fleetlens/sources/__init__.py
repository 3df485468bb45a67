"""Scans of the fleet's exported tables and documents."""

from fleetlens.sources.inventory import (
    cluster_catalog,
    cluster_members,
    fleet_clusters,
    scan_group_members,
    scan_instances,
    scan_lb_members,
    scan_scaling_groups,
    member_volumes,
    scan_volumes,
    tagged_groups,
)
from fleetlens.sources.documents import read_manifest_objects, scan_metric_envelopes
from fleetlens.sources.manifests import manifest_lines, user_request_rejects, user_requests
from fleetlens.sources.status import (
    clean_metric_samples,
    job_snapshot_as_of,
    jobs_as_of_each,
    latest_catalog,
    scan_nodes,
    scan_settings,
    scan_store_metrics,
    snapshot_as_of,
)
from fleetlens.sources.tables import FleetTables, read_table, scan_catalog, scoped_tables

__all__ = [
    "FleetTables",
    "clean_metric_samples",
    "cluster_catalog",
    "cluster_members",
    "fleet_clusters",
    "job_snapshot_as_of",
    "jobs_as_of_each",
    "latest_catalog",
    "manifest_lines",
    "read_manifest_objects",
    "read_table",
    "scan_group_members",
    "scan_instances",
    "scan_lb_members",
    "scan_metric_envelopes",
    "scan_nodes",
    "scan_scaling_groups",
    "scan_settings",
    "scan_store_metrics",
    "member_volumes",
    "scan_volumes",
    "scan_catalog",
    "scoped_tables",
    "snapshot_as_of",
    "tagged_groups",
    "user_request_rejects",
    "user_requests",
]
