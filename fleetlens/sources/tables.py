"""Reading the fleet's exported tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one exported table (``<data_dir>/<name>.parquet``) with its schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class FleetTables:
    """Lazily opened fleet tables of one export folder.

    Each property is a plain scan; Catalyst prunes columns and pushes the
    filters of the job that uses it into the Parquet reader.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def scaling_groups(self) -> DataFrame:
        return self.table("scaling_groups")

    @cached_property
    def instances(self) -> DataFrame:
        return self.table("instances")

    @cached_property
    def node_status(self) -> DataFrame:
        return self.table("node_status")

    @cached_property
    def job_status(self) -> DataFrame:
        return self.table("job_status")

    @cached_property
    def changefeed_history(self) -> DataFrame:
        return self.table("changefeed_history")

    @cached_property
    def catalog_snapshots(self) -> DataFrame:
        return self.table("catalog_snapshots")

    @cached_property
    def metric_samples(self) -> DataFrame:
        return self.table("metric_samples")

    @cached_property
    def check_runs(self) -> DataFrame:
        return self.table("check_runs")

    @cached_property
    def maintenance_runs(self) -> DataFrame:
        return self.table("maintenance_runs")

    @cached_property
    def text_captures(self) -> DataFrame:
        return self.table("text_captures")

    @cached_property
    def user_registry(self) -> DataFrame:
        return self.table("user_registry")

    @cached_property
    def credential_tags(self) -> DataFrame:
        return self.table("credential_tags")

    @cached_property
    def mute_rules(self) -> DataFrame:
        return self.table("mute_rules")

    @cached_property
    def exclusion_requests(self) -> DataFrame:
        return self.table("exclusion_requests")

    @cached_property
    def metric_responses(self) -> DataFrame:
        return self.table("metric_responses")


def scoped_tables(t: FleetTables, keys: DataFrame, names=("node_status", "job_status")) -> FleetTables:
    """``t`` with the listed tables cut to the clusters in ``keys`` (``K``).

    Status tables are cut with a left-semi join on ``K``; inventory exports,
    which name their cluster in the ``db_cluster`` tag, are cut on the tag
    value and region. Each cut table is then checkpointed eagerly to the
    shared checkpoint folder, so a plan that reads it many times reads the
    full input only once.
    """
    from pyspark.sql import functions as F

    from fleetlens.functions import tag_value
    from fleetlens.functions.reuse import computed_once
    from fleetlens.schemas import K

    wanted = computed_once(keys.select(*K).distinct())
    tags = wanted.select(F.concat("cluster_name", F.lit("_"), "deployment_env").alias("_tag"), "region")
    scoped = FleetTables(t.spark, t.data_dir)
    for name in names:
        df = getattr(t, name)
        if "cluster_name" in df.columns:
            cut = df.join(wanted, on=K, how="left_semi")
        else:
            cut = df.withColumn("_tag", tag_value("tags")).join(tags, on=["_tag", "region"], how="left_semi") \
                .drop("_tag")
        scoped.__dict__[name] = cut.checkpoint(eager=True)
    return scoped


def scan_catalog(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``table`` whose values equal those of at least one row of ``keys`` in all its columns.

    Rows stay as they are, repeats included. Null matches nothing. Where a key
    column has few values, they reach the Parquet reader as a filter; a join
    then matches whole keys.
    """
    from fleetlens.functions.reuse import computed_once
    from fleetlens.sinks.store import rows_like

    wanted = computed_once(keys.dropna().distinct())
    for column in keys.columns:
        table = rows_like(table, wanted, column)
    return table.join(wanted, on=keys.columns, how="left_semi").select(*table.columns)
