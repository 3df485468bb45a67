"""Keeping the health-check workflow state table current from the stream of
check attempts, with ``foreachBatch``.

The attempts of each micro-batch are appended to those of their workflow, then
the state rows of the keys the batch touched are recomputed from all their
attempts and the state table is published as a new version, together with the
batch's name. Restarting from the checkpoint replays at most the last batch. If
its version was published, nothing happens; otherwise its attempts may be
appended again, which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schemas import CHECK_RUNS
from fleetlens.sinks.store import is_applied, read_published, rows_like, upsert_version
from fleetlens.operators.workflow import MAX_RETRIES, STATE_KEY, latest_state, workflow_retry_state

STATE_COLUMNS = STATE_KEY + ["attempt_seq", "check_type", "status", "retry_count"]


def apply_attempt_batch(spark: SparkSession, batch: DataFrame, root: str, name: str,
                        max_retries: int = MAX_RETRIES) -> None:
    """Fold one micro-batch of attempts into the state table under ``root``, once for each ``name``."""
    if is_applied(spark, f"{root}/state", name):
        return
    batch.write.mode("append").partitionBy("workflow_id").parquet(f"{root}/attempts")
    attempts = rows_like(spark.read.schema(CHECK_RUNS).parquet(f"{root}/attempts"), batch, "workflow_id")
    touched = batch.select(*STATE_KEY).distinct()
    replay = attempts.join(touched, on=STATE_KEY, how="left_semi")
    fresh = latest_state(workflow_retry_state(replay, max_retries)).select(*STATE_COLUMNS)
    upsert_version(spark, fresh, f"{root}/state", STATE_KEY, batch=name)


def start_workflow_state(spark: SparkSession, attempts: DataFrame, root: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Run the state-table upkeep over a stream of check attempts."""
    writer = (attempts.select(*[c.name for c in CHECK_RUNS]).writeStream
              .foreachBatch(lambda df, number: apply_attempt_batch(spark, df, root, f"{checkpoint_dir}#{number}"))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def workflow_state_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current state table, one row per workflow, cluster and account."""
    table = read_published(spark, f"{root}/state")
    return None if table is None else table.select(*STATE_COLUMNS).withColumn(
        "retry_count", F.col("retry_count").cast("int"))
