"""Streaming twins of the batch monitors.

All streams carry a 10-minute event-time watermark, declared on the raw
input before any filter, so rows of every kind (including metrics or
clusters a job ignores) advance event time. Windows and per-key
decisions are emitted once, when the watermark passes them; checkpoints
make a restarted query resume without emitting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schemas import K, METRIC_SAMPLES, NODE_STATUS
from fleetlens.operators.monitoring import CPU_METRIC, CPU_THRESHOLD, STEP_SECONDS, WINDOW_SECONDS

WATERMARK = "10 minutes"
LATE_AFTER_US = 10 * 60 * 1000000


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet folder (or file pattern) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_sustained_cpu(samples: DataFrame, threshold: float = CPU_THRESHOLD) -> DataFrame:
    """Per cluster and 10 s window end: the least 10 s average over the last five minutes.

    Two chained event-time aggregations. The first keeps the distinct samples of
    each cluster and 10 s bucket, so that repeats count once. The second keeps, for
    blocks of ten minutes that begin every five, the least average in each of the 30
    windows that end in a block's second half. A bucket thus meets two blocks, not 30 windows,
    and a block is emitted when the watermark passes its end.

    Filters on other columns than the event time would be applied before the
    watermark, and rows of other metrics would stop advancing it, so the
    filtered columns are tied to the event time first.
    """
    tied = {c: F.when(F.col("ts").isNotNull(), F.col(c)) for c in ("metric", "value")}
    rows = (samples.withWatermark("ts", WATERMARK).withColumns(tied)
            .filter((F.col("metric") == CPU_METRIC) & F.col("value").isNotNull()
                    & (F.unix_micros("received_at") - F.unix_micros("ts") <= LATE_AFTER_US)))
    # sorted, so that a bucket's average does not depend on the order of arrival
    values = F.array_sort(F.collect_set(F.struct("node_id", "ts", "received_at", "value")))["value"]
    buckets = (rows.groupBy(*K, F.window("ts", f"{STEP_SECONDS} seconds").alias("b")).agg(values.alias("values"))
               .select(*K, F.window_time("b").alias("bucket_time"),
                       (F.aggregate("values", F.lit(0.0), lambda total, v: total + v) / F.size("values")).alias("bucket_avg")))
    steps = WINDOW_SECONDS // STEP_SECONDS
    place = F.floor((F.unix_seconds("bucket_time") - F.unix_seconds("block.start")) / STEP_SECONDS)
    placed = (buckets.withColumn("block", F.window("bucket_time", f"{2 * WINDOW_SECONDS} seconds", f"{WINDOW_SECONDS} seconds"))
              .select(*K, "block", place.alias("place"), "bucket_avg"))
    blocks = placed.groupBy(*K, "block").agg(*[
        F.min(F.when(F.col("place").between(first, first + steps - 1), F.col("bucket_avg"))).alias(f"least_{first}")
        for first in range(1, steps + 1)])
    windows = blocks.select(*K, F.explode(F.array(*[
        F.struct((F.col("block.start") + F.make_dt_interval(secs=F.lit((first + steps) * STEP_SECONDS))).alias("window_end"),
                 F.col(f"least_{first}").alias("min_avg_cpu")) for first in range(1, steps + 1)])).alias("w"))
    return (windows.select(*K, "w.*").filter(F.col("min_avg_cpu").isNotNull())
            .withColumn("exceeded", F.col("min_avg_cpu") > threshold))


def stream_connection_drain(node_status: DataFrame, old_nodes: DataFrame) -> DataFrame:
    """Per cluster with old nodes and minute: whether every old node holds at most one connection.

    ``old_nodes`` is the static ``K, node_id`` list of nodes to drain. The
    stream meets it in two stream-static joins (the per-cluster count and
    the node flags); a missing old node counts as not drained.
    """
    counts = old_nodes.groupBy(*K).agg(F.count("*").alias("n_old"))
    flags = old_nodes.select(*K, "node_id").distinct().withColumn("is_old", F.lit(True))
    rows = (node_status.withWatermark("observed_at", WATERMARK)
            .dropDuplicatesWithinWatermark([*K, "node_id", "observed_at"])
            .join(counts, on=K)
            .join(flags, on=K + ["node_id"], how="left"))
    ok = F.coalesce(F.col("is_old"), F.lit(False)) & F.col("sql_conns").isNotNull() & (F.col("sql_conns") <= 1)
    per_minute = (rows.groupBy(*K, "n_old", F.window("observed_at", "1 minute").alias("m"))
                  .agg(F.collect_set(F.when(ok, F.col("node_id"))).alias("ok_nodes")))
    drained = F.size("ok_nodes")
    return per_minute.select(*K, F.col("m.start").alias("minute"), (drained == F.col("n_old")).alias("drained"),
                             (F.col("n_old") - drained).cast("int").alias("pending_count"))


def start_to_parquet(df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True,
                     output_mode: str = "append") -> StreamingQuery:
    """Run ``df`` into a Parquet sink with a checkpoint (processes what is there, then stops)."""
    writer = (df.writeStream.format("parquet").outputMode(output_mode)
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


__all__ = ["METRIC_SAMPLES", "NODE_STATUS", "read_stream", "start_to_parquet", "stream_connection_drain",
           "stream_sustained_cpu"]
