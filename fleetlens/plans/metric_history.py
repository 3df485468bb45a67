"""A stored five-minute history of every node metric, corrected by late samples.

Under its folder the history keeps

* ``samples``: every loaded sample with a value, by day;
* ``quarantine``: loaded rows without a value;
* ``windows``: summaries of the windows that a load touched, with the number
  of that load. The summary of the latest load counts.

All three only grow, so a load that stops midway can be repeated, and so can
one that finished. One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import METRIC_SAMPLES
from fleetlens.sinks.store import read_if_exists
from fleetlens.sources import clean_metric_samples
from fleetlens.sources.status import SERIES

WINDOW_S = 300
# A sample is late when it arrives so many seconds after its window's end.
LATE_S = 600

WINDOW_KEY = [*SERIES, "window_start"]
SUMMARY = ["samples", "min_value", "max_value", "avg_value", "late_samples"]


def window_start(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / WINDOW_S) * WINDOW_S)


def window_summaries(samples: DataFrame) -> DataFrame:
    """One row per series and five-minute window that holds a valid sample."""
    clean, _ = clean_metric_samples(samples, window_start(F.col("ts")))
    late = F.unix_micros("received_at") - F.unix_micros("window_start") > (WINDOW_S + LATE_S) * 1_000_000
    return (clean.withColumnRenamed("period", "window_start").groupBy(*WINDOW_KEY)
            .agg(F.count("*").alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.avg("value").alias("avg_value"), F.count_if(late).alias("late_samples")))


def load_samples(spark: SparkSession, feed: DataFrame, root: str) -> None:
    """Add ``feed`` to the history under ``root`` and correct the windows it touches."""
    stored, windows = f"{root}/samples", f"{root}/windows"
    feed = feed.select(*METRIC_SAMPLES.fieldNames())
    feed.filter(F.col("value").isNull()).write.mode("append").parquet(f"{root}/quarantine")
    earlier = read_if_exists(spark, windows)
    number = 0 if earlier is None else earlier.agg(F.coalesce(F.max("load"), F.lit(0))).first()[0]
    valid = feed.filter(F.col("value").isNotNull()).withColumn("day", F.to_date("ts"))
    valid.write.mode("append").partitionBy("day").parquet(stored)
    if earlier is None:
        # nothing was summarized yet, so every stored window is due
        due = spark.read.schema(valid.schema).parquet(stored)
    else:
        key = [*SERIES, "day", "window_start"]
        touched = valid.withColumn("window_start", window_start(F.col("ts"))).select(*key).distinct()
        due = (spark.read.schema(valid.schema).parquet(stored)
               .withColumn("window_start", window_start(F.col("ts"))).join(touched, on=key, how="left_semi"))
    window_summaries(due).withColumn("load", F.lit(number + 1).cast("long")).write.mode("append").parquet(windows)


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole history under ``root``, each window as its latest load left it."""
    return (spark.read.parquet(f"{root}/windows").groupBy(*WINDOW_KEY)
            .agg(*[F.max_by(c, "load").alias(c) for c in SUMMARY]))
