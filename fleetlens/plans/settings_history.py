"""A stored history of every cluster setting, extended by each load of catalog collections.

Under its folder lie ``collections``, the settings of every collection taken in,
and ``history``, one row for each time that a setting kept one value.

A load of newer collections goes on from the rows that hold at the cluster's last
one. Where a collection arrives late, the history of its cluster is made anew. The
history is written before the collections, so a load that stopped midway can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.schemas import K
from fleetlens.sinks.store import read_if_exists, read_published, upsert_version

COLUMNS = [*K, "variable", "value", "valid_from", "valid_to", "change"]


def setting_periods(collections: DataFrame, going_on: DataFrame | None = None) -> DataFrame:
    """One row for each unbroken run of collections that list a setting with one value.

    ``collections`` holds ``K, collected_at, settings``; copies count once. Rows of
    ``going_on`` hold at the first of a cluster's collections and keep their start.
    """
    by_time = Window.partitionBy(*K).orderBy("collected_at")
    times = (collections.select(*K, "collected_at").distinct()
             .withColumn("_before", F.lag("collected_at").over(by_time)).withColumn("_after", F.lead("collected_at").over(by_time)))
    listed = (collections.select(*K, "collected_at", F.explode("settings").alias("s")).filter("s.variable is not null")
              .groupBy(*K, "collected_at", F.col("s.variable").alias("variable")).agg(F.max("s.value").alias("value")))
    if going_on is not None:
        listed = listed.unionByName(going_on, allowMissingColumns=True)
    else:
        listed = listed.withColumns({"valid_from": F.lit(None).cast("timestamp"), "change": F.lit(None).cast("string")})
    in_order = Window.partitionBy(*K, "variable").orderBy("collected_at")
    listed_before = F.coalesce(F.lag("collected_at").over(in_order) == F.col("_before"), F.lit(False))
    rows = listed.join(times, on=[*K, "collected_at"]).withColumn("_listed", listed_before)
    same = F.col("_listed") & F.col("value").eqNullSafe(F.lag("value").over(in_order))
    change = (F.when(F.col("_before").isNull(), "first").when(F.col("_listed"), "changed").otherwise("added"))
    start = F.struct("collected_at", F.coalesce("valid_from", "collected_at").alias("valid_from"), F.coalesce("change", change).alias("change"))
    return (rows.withColumn("_start", start).withColumn("_begins", (~same).cast("int"))
            .withColumn("_run", F.sum("_begins").over(in_order)).groupBy(*K, "variable", "_run")
            .agg(F.min("_start").alias("s"), F.max(F.struct("collected_at", "_after", "value")).alias("e"))
            .select(*K, "variable", "e.value", "s.valid_from", F.col("e._after").alias("valid_to"), "s.change"))


def load_collections(spark: SparkSession, catalog: DataFrame, root: str) -> DataFrame:
    """Add the readable collections of ``catalog`` to the history under ``root`` and return the whole history."""
    stored, history = f"{root}/collections", f"{root}/history"
    settings = F.transform("settings", lambda s: F.struct(s["variable"].alias("variable"), s["value"].alias("value")))
    loaded = (catalog.filter("collection_error is null and settings is not null and collected_at is not null")
              .select(*K, "collected_at", settings.alias("settings")))
    earlier = read_if_exists(spark, stored, loaded.schema)
    if earlier is None:
        upsert_version(spark, setting_periods(loaded), history, [*K, "variable", "valid_from"], spread_by=K)
        loaded.write.mode("append").parquet(stored)
        return read_published(spark, history).select(*COLUMNS)

    new = loaded.join(earlier.select(*K, "collected_at"), on=[*K, "collected_at"], how="left_anti").checkpoint(eager=True)
    last = earlier.groupBy(*K).agg(F.max("collected_at").alias("last_at")).join(new.select(*K).distinct(), on=K, how="left_semi")
    late = new.join(last, on=K).filter("collected_at < last_at").select(*K).distinct().checkpoint(eager=True)
    last = last.join(late, on=K, how="left_anti")
    going_on = (read_published(spark, history).join(last, on=K)
                .filter("valid_from <= last_at and (valid_to is null or valid_to > last_at)")
                .select(*K, F.col("last_at").alias("collected_at"), "variable", "value", "valid_from", "change"))
    at_last = last.select(*K, F.col("last_at").alias("collected_at"), F.array().cast(loaded.schema["settings"].dataType).alias("settings"))
    newer = setting_periods(new.join(late, on=K, how="left_anti").unionByName(at_last), going_on)
    upsert_version(spark, newer, history, [*K, "variable", "valid_from"], spread_by=K)
    again = setting_periods(earlier.unionByName(new).join(late, on=K, how="left_semi"))
    upsert_version(spark, again, history, K)
    new.write.mode("append").parquet(stored)
    return read_published(spark, history).select(*COLUMNS)
