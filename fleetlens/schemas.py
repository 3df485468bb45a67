"""Declared schemas of the fleet tables and of the common result shapes.

Every exported document is read with its schema declared up front, so a
scan never infers types and a missing field is a NULL instead of a surprise.
A cluster is identified by ``K = (cluster_name, deployment_env, region)``;
node ids, job ids and addresses are only unique within ``K``.
"""

from __future__ import annotations

from pyspark.sql import types as T

K = ["cluster_name", "deployment_env", "region"]

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampType()
_NANOS = T.DecimalType(38, 10)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _key_fields() -> list[tuple[str, T.DataType]]:
    return [("cluster_name", _S), ("deployment_env", _S), ("region", _S)]


TAGS = T.ArrayType(_struct(("key", _S), ("value", _S)))

SCALING_GROUPS = _struct(
    ("group_name", _S),
    ("region", _S),
    ("min_size", _I),
    ("max_size", _I),
    ("desired_capacity", _I),
    ("tags", TAGS),
    ("instances", T.ArrayType(_struct(
        ("instance_id", _S), ("availability_zone", _S),
        ("health_status", _S), ("lifecycle_state", _S)))),
    ("balancer", _struct(
        ("name", _S),
        ("members", T.ArrayType(_struct(("instance_id", _S), ("state", _S)))))),
    ("captured_at", _TS),
)

INSTANCES = _struct(
    ("instance_id", _S),
    ("reservation_id", _S),
    ("region", _S),
    ("state", _S),
    ("private_ip", _S),
    ("launch_time", _TS),
    ("instance_type", _S),
    ("availability_zone", _S),
    ("tags", TAGS),
    ("volumes", T.ArrayType(_struct(
        ("volume_id", _S), ("volume_type", _S), ("size", _I),
        ("iops", _I), ("throughput", _I), ("device", _S)))),
    ("captured_at", _TS),
)

NODE_STATUS = _struct(
    *_key_fields(),
    ("node_id", _L),
    ("observed_at", _TS),
    ("address", _S),
    ("locality", _S),
    ("server_version", _S),
    ("build_tag", _S),
    ("started_at", _TS),
    ("updated_at", _TS),
    ("sql_conns", _L),
    ("stores", T.ArrayType(_struct(
        ("store_id", _I), ("metrics", T.MapType(_S, _D, True))))),
)

JOB_STATUS = _struct(
    *_key_fields(),
    ("job_id", _L),
    ("observed_at", _TS),
    ("job_type", _S),
    ("status", _S),
    ("running_status", _S),
    ("error", _S),
    ("description", _S),
    ("created", _TS),
    ("finished", _TS),
    ("high_water_timestamp", _NANOS),
    ("coordinator_id", _L),
    ("poll_goal", _S),
    ("workflow_id", _S),
)

CHANGEFEED_HISTORY = _struct(
    *_key_fields(),
    ("job_id", _L),
    ("observed_at", _TS),
    ("status", _S),
    ("high_water_timestamp", _NANOS),
)

EXCLUSION = _struct(("azs", T.ArrayType(_S)), ("nodes", T.ArrayType(_L)), ("is_valid", _B))

CATALOG_SNAPSHOTS = _struct(
    *_key_fields(),
    ("collected_at", _TS),
    ("collection_error", _S),
    ("settings", T.ArrayType(_struct(
        ("variable", _S), ("value", _S), ("setting_type", _S), ("description", _S)))),
    ("schedules", T.ArrayType(_struct(
        ("schedule_id", _L), ("label", _S), ("schedule_status", _S), ("recurrence", _S)))),
    ("zone_config", _S),
    ("protected_timestamps", T.ArrayType(_struct(
        ("record_id", _S), ("ts", _NANOS), ("meta_type", _S)))),
    ("exclusions", T.ArrayType(EXCLUSION)),
)

METRIC_SAMPLES = _struct(
    *_key_fields(),
    ("node_id", _L),
    ("metric", _S),
    ("ts", _TS),
    ("value", _D),
    ("received_at", _TS),
)

CHECK_RUNS = _struct(
    ("workflow_id", _S),
    *_key_fields(),
    ("account", _S),
    ("check_type", _S),
    ("attempt_seq", _L),
    ("started_at", _TS),
    ("status", _S),
    ("check_result", _S),
    ("check_output", _S),
)

MAINTENANCE_RUNS = _struct(
    ("run_id", _S),
    *_key_fields(),
    ("account", _S),
    ("operation_type", _S),
    ("operator_name", _S),
    ("status", _S),
    ("created_at", _TS),
    ("updated_at", _TS),
    ("requested_capacity", _I),
    ("target_version", _S),
    ("old_instance_ids", T.ArrayType(_S)),
)

TEXT_CAPTURES = _struct(
    ("capture_id", _S),
    ("source", _S),
    ("object_key", _S),
    *_key_fields(),
    ("node_id", _L),
    ("captured_at", _TS),
    ("stdout", _S),
    ("stderr", _S),
)

USER_REGISTRY = _struct(
    *_key_fields(),
    ("account", _S),
    ("database_name", _S),
    ("role_name", _S),
    ("certificate_path", _S),
    ("created_at", _TS),
    ("updated_at", _TS),
)

CREDENTIAL_TAGS = _struct(
    ("credential_id", _S),
    ("name", _S),
    ("description", _S),
    ("tags", TAGS),
    ("created_at", _TS),
)

MATCHERS = T.ArrayType(_struct(("name", _S), ("type", _S), ("value", _S)))

MUTE_RULES = _struct(
    ("slug", _S),
    ("name", _S),
    ("comment", _S),
    ("label_matchers", MATCHERS),
    ("starts_at", _TS),
    ("ends_at", _TS),
)

EXCLUSION_REQUESTS = _struct(
    ("request_id", _S),
    *_key_fields(),
    ("requested_at", _TS),
    ("requested_by", _S),
    ("zones", _S),
)

METRIC_RESPONSES = _struct(
    ("response_id", _S),
    *_key_fields(),
    ("metric", _S),
    ("requested_at", _TS),
    ("body", _S),
)

TABLES: dict[str, T.StructType] = {
    "scaling_groups": SCALING_GROUPS,
    "instances": INSTANCES,
    "node_status": NODE_STATUS,
    "job_status": JOB_STATUS,
    "changefeed_history": CHANGEFEED_HISTORY,
    "catalog_snapshots": CATALOG_SNAPSHOTS,
    "metric_samples": METRIC_SAMPLES,
    "check_runs": CHECK_RUNS,
    "maintenance_runs": MAINTENANCE_RUNS,
    "text_captures": TEXT_CAPTURES,
    "user_registry": USER_REGISTRY,
    "credential_tags": CREDENTIAL_TAGS,
    "mute_rules": MUTE_RULES,
    "exclusion_requests": EXCLUSION_REQUESTS,
    "metric_responses": METRIC_RESPONSES,
}

# The common verdict shape of every health check.
CHECK_COLUMNS = K + ["check_type", "check_result", "details"]
