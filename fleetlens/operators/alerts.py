"""Alert mute rules around a repave: the rules to create, and the extension
or removal of existing ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF, lit_ts
from fleetlens.schemas import K
from fleetlens.operators.fleet import repaves_in_progress

MUTE_DURATION = dt.timedelta(hours=1)

# Alert kinds muted during a repave, with their descriptions.
DEFAULT_KINDS = [
    ("node_count_down", "Node count decreased"),
    ("node_count_up", "Node count increased"),
    ("changefeed_stopped", "Changefeed stopped"),
    ("under_replicated", "Under-replicated ranges"),
    ("backup_failed", "Backup failed"),
]


def _one_hour_after(as_of) -> F.Column:
    return lit_ts(as_of) + F.expr(f"INTERVAL {int(MUTE_DURATION.total_seconds())} SECONDS")


def mute_rule_plan(maintenance_runs: DataFrame, kinds=DEFAULT_KINDS, as_of=AS_OF) -> DataFrame:
    """One one-hour rule per cluster under repave and alert kind.

    ``kinds`` is a short list of ``(kind, description)`` rows; it becomes a
    literal array that each cluster row explodes, so no join is needed.
    """
    kind_rows = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(d).alias("description")) for k, d in kinds])
    clusters = (repaves_in_progress(maintenance_runs)
                .select(*K, F.explode(kind_rows).alias("k"))
                .select(*K, "k.kind", "k.description"))
    exact = F.lit("EXACT")
    matchers = F.array(
        F.struct(F.lit("cluster").alias("name"), exact.alias("type"),
                 F.concat(F.col("cluster_name"), F.lit("_"), F.col("deployment_env")).alias("value")),
        F.struct(F.lit("description").alias("name"), exact.alias("type"), F.col("description").alias("value")),
        F.struct(F.lit("region").alias("name"), exact.alias("type"), F.col("region").alias("value")))
    slug = F.concat_ws("-", F.regexp_replace("cluster_name", "_", "-"), F.col("deployment_env"),
                       F.regexp_replace("kind", "_", "-"))
    return (clusters
            .select(*K, "kind", slug.alias("slug"), lit_ts(as_of).alias("starts_at"),
                    _one_hour_after(as_of).alias("ends_at"), matchers.alias("matchers")))


def mute_rule_maintenance(rules: DataFrame, slugs, action: str = "extend", as_of=AS_OF) -> DataFrame:
    """Extend listed rules to ``as_of + 1 h`` or drop them; unknown slugs are skipped.

    ``slugs`` is a list, or a DataFrame with a ``slug`` column (joined, so
    the list may be as long as the fleet's rule set).
    """
    expired = F.col("ends_at") < lit_ts(as_of)
    if isinstance(slugs, DataFrame):
        marks = slugs.select("slug").distinct().withColumn("_listed", F.lit(True))
        rules = rules.join(marks, on="slug", how="left").withColumn(
            "_listed", F.coalesce(F.col("_listed"), F.lit(False)))
    else:
        rules = rules.withColumn("_listed", F.col("slug").isin(list(slugs)))
    base = rules.select("slug", "name", "comment", "starts_at", "ends_at", expired.alias("expired"), "_listed")
    if action == "remove":
        return base.filter(~F.col("_listed")).select(
            "slug", "name", "comment", "starts_at", "ends_at", "expired", F.lit(False).alias("changed"))
    if action != "extend":
        raise ValueError("action must be 'extend' or 'remove'")
    return base.select(
        "slug", "name",
        F.when(F.col("_listed"), F.coalesce(F.col("comment"), F.lit(""))).otherwise(F.col("comment")).alias("comment"),
        "starts_at",
        F.when(F.col("_listed"), _one_hour_after(as_of)).otherwise(F.col("ends_at")).alias("ends_at"),
        "expired", F.col("_listed").alias("changed"))
