"""Small fleet tables built row by row for boundary tests.

Every row names only the fields a test cares about; the rest are NULL.
The clusters, hosts and jobs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fleetlens.schemas import TABLES

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 12, 1, 3, 0, 0, tzinfo=UTC)
KEY = {"cluster_name": "alpha", "deployment_env": "prod", "region": "us-west-2"}


def at(seconds_before_as_of: float) -> dt.datetime:
    return AS_OF - dt.timedelta(seconds=seconds_before_as_of)


def table(spark, name: str, rows: list[dict]):
    schema = TABLES[name]
    names = [f.name for f in schema.fields]
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, f"{name} has no fields {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def node(node_id: int, **fields) -> dict:
    row = {**KEY, "node_id": node_id, "observed_at": at(30), "address": f"10.0.0.{node_id}:26257",
           "locality": "region=us-west-2,az=us-west-2a", "server_version": "23.1", "build_tag": "v23.1.14",
           "started_at": at(86400), "updated_at": at(30), "sql_conns": 0, "stores": []}
    row.update(fields)
    return row


def job(job_id: int, **fields) -> dict:
    row = {**KEY, "job_id": job_id, "observed_at": at(60), "job_type": "CHANGEFEED", "status": "running",
           "description": "CREATE CHANGEFEED FOR TABLE t INTO 'kafka://broker.example.invalid:9092'",
           "created": at(86400)}
    row.update(fields)
    return row


def group(name: str, members: list[tuple], tag: str = "alpha_prod", balancer=None, region="us-west-2") -> dict:
    return {"group_name": name, "region": region, "min_size": 3, "max_size": 9, "desired_capacity": len(members),
            "tags": [("db_cluster", tag)],
            "instances": [m if len(m) == 4 else (*m, "InService") for m in members],
            "balancer": balancer, "captured_at": at(60)}


def instance(instance_id: str, zone: str = "us-west-2a", state: str = "running", ip: str | None = None,
             tag: str = "alpha_prod", launch: dt.datetime | None = None, volumes=None, itype="m6i.xlarge") -> dict:
    return {"instance_id": instance_id, "reservation_id": "r-1", "region": "us-west-2", "state": state,
            "private_ip": ip, "launch_time": launch or at(86400), "instance_type": itype,
            "availability_zone": zone, "tags": [("db_cluster", tag)], "volumes": volumes or [],
            "captured_at": at(60)}


def catalog(**fields) -> dict:
    row = {**KEY, "collected_at": at(1800), "collection_error": None, "settings": [], "schedules": [],
           "zone_config": "ALTER RANGE default CONFIGURE ZONE USING num_replicas = 5",
           "protected_timestamps": [], "exclusions": []}
    row.update(fields)
    return row
