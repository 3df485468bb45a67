"""User-access manifests: whole text objects parsed into user requests.

Two kinds of object exist. A ``user_manifest`` object is keyed by the
cluster name and holds one ``type:database:user`` line per user; a
``user_request`` object is keyed ``<cluster>_<database>_<user>`` and holds
one line. Bad lines are sent to a rejects table with a reason instead of
failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.schemas import K

# The user types a manifest line may name (exact lower case).
USER_TYPES = ("app", "dba", "readonly", "analytics_exporter", "mode", "ui")

MANIFEST_SOURCES = ("user_manifest", "user_request")


def manifest_lines(text_captures: DataFrame) -> DataFrame:
    """Every non-blank manifest line with its parsed parts and validity."""
    objs = text_captures.filter(F.col("source").isin(list(MANIFEST_SOURCES)))
    lines = (objs.select("source", "object_key", "deployment_env", "region",
                         F.posexplode(F.split(F.coalesce(F.col("stdout"), F.lit("")), "\n"))
                         .alias("pos", "raw"))
             .withColumn("line", F.regexp_replace(F.regexp_replace("raw", "\r$", ""), r"^\s+|\s+$", ""))
             .filter(F.col("line") != "")
             .withColumn("line_no", (F.col("pos") + 1).cast("int"))
             .withColumn("parts", F.split("line", ":")))
    p = [F.try_element_at(F.col("parts"), F.lit(i)) for i in (1, 2, 3)]
    well_formed = (F.size("parts") == 3) & (F.length(p[0]) > 0) & (F.length(p[1]) > 0) & (F.length(p[2]) > 0)
    suffix = F.concat(F.lit("_"), p[1], F.lit("_"), p[2])
    is_request = F.col("source") == "user_request"
    key_ok = ~is_request | F.col("object_key").endswith(suffix)
    cluster = F.when(is_request,
                     F.expr("substring(object_key, 1, length(object_key) - length(suffix))"))\
        .otherwise(F.col("object_key"))
    return (lines
            .withColumn("suffix", suffix)
            .withColumn("user_type", F.when(well_formed, p[0]))
            .withColumn("database_name", F.when(well_formed, p[1]))
            .withColumn("role_name", F.when(well_formed, p[2]))
            .withColumn("reason", F.when(~well_formed, "format")
                        .when(~F.col("user_type").isin(list(USER_TYPES)), "unknown_type")
                        .when(~key_ok, "key_mismatch"))
            .withColumn("cluster_name", F.when(F.col("reason").isNull(), cluster))
            .drop("suffix", "raw", "pos"))


def _with_conflicts(lines: DataFrame) -> DataFrame:
    valid = lines.filter(F.col("reason").isNull())
    clash = (valid.groupBy(*K, "role_name")
             .agg(F.count_distinct("user_type", "database_name").alias("variants"))
             .filter(F.col("variants") > 1)
             .select(*K, "role_name", F.lit(True).alias("_conflict")))
    return valid.join(clash, on=K + ["role_name"], how="left")


def user_requests(text_captures: DataFrame) -> DataFrame:
    """Valid requests, one per (cluster, role); clashing lines give none."""
    valid = _with_conflicts(manifest_lines(text_captures)).filter(F.col("_conflict").isNull())
    return (valid.groupBy(*K, "user_type", "database_name", "role_name")
            .agg(F.min(F.struct("object_key", "line_no")).alias("first"))
            .select(*K, "user_type", "database_name", "role_name",
                    F.col("first.object_key").alias("object_key"), F.col("first.line_no").alias("line_no")))


def user_request_rejects(text_captures: DataFrame) -> DataFrame:
    """Manifest lines that are not requests, with the first reason that applies."""
    lines = manifest_lines(text_captures)
    bad = lines.filter(F.col("reason").isNotNull())
    conflicts = (_with_conflicts(lines).filter(F.col("_conflict"))
                 .withColumn("reason", F.lit("conflict")))
    cols = ["object_key", "deployment_env", "region", "line_no", "line", "reason"]
    return bad.select(*cols).unionByName(conflicts.select(*cols))
