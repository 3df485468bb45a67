"""Column expressions shared by the operators; all are Spark built-ins."""

from fleetlens.functions.exprs import (
    AS_OF,
    cluster_from_tag,
    epoch,
    epoch_seconds_half_up,
    lit_ts,
    nanos_to_seconds_half_up,
    size_to_mib,
    tag_value,
)

__all__ = [
    "AS_OF",
    "cluster_from_tag",
    "epoch",
    "epoch_seconds_half_up",
    "lit_ts",
    "nanos_to_seconds_half_up",
    "size_to_mib",
    "tag_value",
]
