"""Scalar building blocks: cluster tags, epoch arithmetic, byte sizes.

Everything stays a JVM expression so it runs inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default evaluation time of every job: the end of the observed window.
AS_OF = dt.datetime(2026, 12, 1, 3, 0, 0, tzinfo=dt.timezone.utc)

CLUSTER_TAG = "db_cluster"


def lit_ts(value: dt.datetime | str) -> Column:
    """A timestamp literal; naive datetimes are taken as UTC."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def epoch(value: dt.datetime) -> int:
    """Whole epoch seconds of a datetime (naive means UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp())


def tag_value(tags: str | Column, key: str = CLUSTER_TAG) -> Column:
    """Value of the first tag whose key equals ``key`` exactly, else NULL."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.try_element_at(F.filter(col, lambda t: t["key"] == F.lit(key)), F.lit(1))["value"]


def cluster_from_tag(value: Column) -> tuple[Column, Column]:
    """Split ``<cluster_name>_<deployment_env>`` at its last underscore."""
    name = F.regexp_extract(value, r"^(.*)_([^_]*)$", 1)
    env = F.regexp_extract(value, r"^(.*)_([^_]*)$", 2)
    return name, env


def epoch_seconds_half_up(ts: Column) -> Column:
    """Epoch seconds of a timestamp, rounded half up to a whole second."""
    return F.floor((F.unix_micros(ts) + F.lit(500000)) / F.lit(1000000)).cast("bigint")


def nanos_to_seconds_half_up(nanos: Column) -> Column:
    """A nanosecond clock value (decimal) as whole seconds, rounded half up."""
    seconds = nanos / F.lit(Decimal(1000000000)).cast("decimal(10,0)")
    return F.round(seconds, 0).cast("bigint")


# Units accepted in byte-size settings, in MiB per unit.
_MIB_PER_UNIT = {"B": 1.0 / 1048576.0, "KiB": 1.0 / 1024.0, "MiB": 1.0, "GiB": 1024.0, "TiB": 1048576.0}
_SIZE_PATTERN = r"^([0-9]+(\.[0-9]+)?) (B|KiB|MiB|GiB|TiB)$"


def size_to_mib(value: Column) -> Column:
    """``'64 MiB'``, ``'1.0 GiB'``, ``'65536 KiB'`` as MiB (double); else NULL."""
    text = F.trim(value)
    number = F.regexp_extract(text, _SIZE_PATTERN, 1).try_cast("double")
    unit = F.regexp_extract(text, _SIZE_PATTERN, 3)
    factor = F.create_map(*[x for u, f in _MIB_PER_UNIT.items() for x in (F.lit(u), F.lit(f))])
    return F.when(text.rlike(_SIZE_PATTERN), number * F.try_element_at(factor, unit))
