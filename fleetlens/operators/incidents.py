"""Incidents in the health-check log: runs of failures between two passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.schemas import K

CHECK_SERIES = [*K, "account", "check_type"]


def health_incidents(log: DataFrame, workflow_id: str) -> DataFrame:
    """Every incident of the check log, seen from the workflow ``workflow_id``.

    The results of a series up to and including its next pass belong together;
    the failures among them are one incident, which that pass closes. Other
    results neither open nor close anything.
    """
    order = F.struct("exec_time", "workflow_id")
    earlier = Window.partitionBy(*CHECK_SERIES).orderBy("exec_time", "workflow_id").rowsBetween(
        Window.unboundedPreceding, -1)
    failed, passed = F.col("check_result") == "fail", F.col("check_result") == "pass"
    return (log.filter(failed | passed)
            .withColumn("passes", F.count_if(passed).over(earlier))
            .groupBy(*CHECK_SERIES, "passes")
            .agg(F.min(F.when(failed, order)).alias("first"), F.max(F.when(failed, F.col("exec_time"))).alias("last_failed_at"),
                 F.count_if(failed).alias("fail_count"), F.max(F.when(passed, F.col("exec_time"))).alias("closed_at"))
            .filter(F.col("fail_count") > 0)
            .select(*CHECK_SERIES, F.col("first.workflow_id").alias("opened_in"), F.col("first.exec_time").alias("opened_at"),
                    "last_failed_at", "fail_count", "closed_at",
                    F.when(F.col("closed_at").isNotNull(), "closed")
                    .when(F.col("first.workflow_id") == workflow_id, "new").otherwise("open").alias("state")))
