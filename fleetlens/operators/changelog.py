"""Change-log events for production repave runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.schemas import K


def change_log_events(maintenance_runs: DataFrame) -> DataFrame:
    """A ``start`` event per production repave run and a ``complete`` event when it succeeded.

    Rows of a run repeat as it is updated: the start is its earliest
    ``created_at``; completion is read from its latest row (``updated_at``,
    NULLs first). Times are epoch milliseconds.
    """
    runs = maintenance_runs.filter((F.col("operation_type") == "repave") & (F.col("deployment_env") != "staging"))
    order = F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("created_at"))
    per_run = (runs.groupBy("run_id")
               .agg(F.min(F.struct("created_at", *K)).alias("first"),
                    F.max_by(F.struct("status", "updated_at", *K), order).alias("last")))
    start = per_run.select("run_id", *[F.col(f"first.{k}").alias(k) for k in K], F.lit("start").alias("event"),
                           F.unix_millis(F.col("first.created_at")).alias("updated_at_ms"))
    done = (per_run.filter(F.col("last.status") == "succeeded")
            .select("run_id", *[F.col(f"last.{k}").alias(k) for k in K], F.lit("complete").alias("event"),
                    F.unix_millis(F.col("last.updated_at")).alias("updated_at_ms")))
    verb = F.when(F.col("event") == "start", "started").otherwise("completed")
    return start.unionByName(done).withColumn(
        "message", F.concat(F.lit("Repave "), verb, F.lit(" for cluster "), F.col("cluster_name")))
