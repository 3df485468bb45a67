"""Point-in-time views of the polled status tables: nodes, stores, jobs,
catalog collections and settings.

Each view keeps, per entity, the last observation at or before ``as_of``.
The pick is a ``max_by``/``max(struct)`` aggregate, so Spark combines
partially on the map side before shuffling on the entity key; no window
over a whole cluster is needed, which keeps a very large cluster from
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import AS_OF, lit_ts, size_to_mib
from fleetlens.schemas import K

# --- nodes -----------------------------------------------------------------

_NODE_FIELDS = ["observed_at", "address", "locality", "server_version", "build_tag",
                "started_at", "updated_at", "sql_conns"]


def _latest_polls(node_status: DataFrame, as_of, fields: list[str]) -> DataFrame:
    recent = node_status.filter(F.col("observed_at") <= lit_ts(as_of))
    return (recent.groupBy(*K, "node_id")
            .agg(F.max_by(F.struct(*fields), F.col("observed_at")).alias("p"))
            .select(*K, "node_id", "p.*"))


def scan_nodes(node_status: DataFrame, as_of=AS_OF) -> DataFrame:
    """Latest poll per node at ``as_of``, with host, port and zone parsed."""
    polls = _latest_polls(node_status, as_of, _NODE_FIELDS)
    has_port = F.col("address").contains(":")
    return polls.select(
        *K, "node_id", "observed_at",
        F.when(has_port, F.regexp_extract("address", r"^(.*):[^:]*$", 1))
         .otherwise(F.col("address")).alias("host"),
        F.when(has_port, F.substring_index("address", ":", -1)).try_cast("int").alias("port"),
        F.when(F.col("locality").contains("az="),
               F.regexp_extract("locality", r"az=([^,]*)", 1)).alias("availability_zone"),
        "server_version", "build_tag", "started_at", "updated_at", "sql_conns",
    )


# Store counters read from each store's metric map, by output column.
STORE_COUNTERS = {
    "replicas": "replicas",
    "overreplicated": "ranges.overreplicated",
    "unavailable": "ranges.unavailable",
    "underreplicated": "ranges.underreplicated",
    "applied_snapshots": "range.snapshots.applied-initial",
}


def store_counters(stores_elem: str = "s") -> list:
    return [F.try_element_at(F.col(f"{stores_elem}.metrics"), F.lit(key)).cast("bigint").alias(name)
            for name, key in STORE_COUNTERS.items()]


def scan_store_metrics(node_status: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per store of each node's latest poll, with its five counters."""
    polls = _latest_polls(node_status, as_of, ["observed_at", "stores"])
    return (polls.select(*K, "node_id", F.explode("stores").alias("s"))
            .select(*K, "node_id", F.col("s.store_id").alias("store_id"), *store_counters("s")))


# --- catalog collections ---------------------------------------------------

_CATALOG_FIELDS = ["collected_at", "collection_error", "settings", "schedules", "zone_config",
                   "protected_timestamps", "exclusions"]


def latest_catalog(catalog: DataFrame, as_of=AS_OF, readable_only: bool = False) -> DataFrame:
    """Each cluster's latest collection at or before ``as_of``.

    With ``readable_only`` the pick is among successful collections only.
    """
    rows = catalog.filter(F.col("collected_at") <= lit_ts(as_of))
    if readable_only:
        rows = rows.filter(F.col("collection_error").isNull())
    return (rows.groupBy(*K)
            .agg(F.max_by(F.struct(*_CATALOG_FIELDS), F.col("collected_at")).alias("c"))
            .select(*K, "c.*"))


def scan_settings(catalog: DataFrame, as_of=AS_OF) -> DataFrame:
    """Settings of each cluster's latest successful collection, sizes in MiB."""
    latest = latest_catalog(catalog, as_of, readable_only=True)
    return (latest.select(*K, "collected_at", F.explode("settings").alias("s"))
            .select(*K, "collected_at", "s.variable", "s.value", "s.setting_type", "s.description",
                    size_to_mib(F.col("s.value")).alias("value_mib")))


# --- jobs --------------------------------------------------------------------

JOB_COLUMNS = ["cluster_name", "deployment_env", "region", "job_id", "observed_at", "job_type",
               "status", "running_status", "error", "description", "created", "finished",
               "high_water_timestamp", "coordinator_id", "poll_goal", "workflow_id"]


def job_snapshot_as_of(job_status: DataFrame, as_of=AS_OF, fields=JOB_COLUMNS) -> DataFrame:
    """Each job's last observed state at or before ``as_of``.

    Statement and error texts are long, so callers that need few columns name
    them in ``fields``; the key, ``observed_at`` and ``status`` always come along.

    Ties on ``observed_at`` go to a request poll (non-null ``poll_goal``),
    then to the greater status text, then to the rest of the row, so the
    pick never depends on row order.
    """
    rest = [c for c in JOB_COLUMNS if c in fields and c not in (*K, "job_id", "observed_at", "status")]
    rows = job_status.filter(F.col("observed_at") <= lit_ts(as_of))
    picked = (rows.groupBy(*K, "job_id")
              .agg(F.max(F.struct(
                  F.col("observed_at").alias("observed_at"),
                  F.col("poll_goal").isNotNull().alias("_has_goal"),
                  F.col("status").alias("status"),
                  *[F.col(c).alias(c) for c in rest])).alias("j")))
    kept = [c for c in JOB_COLUMNS if c in ("observed_at", "status", *rest)]
    return picked.select(*K, "job_id", *[F.col(f"j.{c}").alias(c) for c in kept])


def jobs_as_of_each(job_status: DataFrame, points: DataFrame) -> DataFrame:
    """Job snapshots at many times at once: ``points`` holds ``K, point_id, t``.

    An as-of merge: each job's polls and the times asked of its cluster are put
    in one order, and every time takes over the state of the last poll
    before it. A poll takes part once, however many times are asked.
    """
    rest = [c for c in JOB_COLUMNS if c not in (*K, "job_id", "observed_at", "status")]
    state = F.struct("observed_at", F.col("poll_goal").isNotNull().alias("_has_goal"), "status", *rest)
    rows = job_status.join(points.select(*K).distinct(), on=K, how="left_semi")
    polls = rows.select(*K, "job_id", F.col("observed_at").alias("_at"), F.lit(None).cast(points.schema["point_id"].dataType)
                        .alias("point_id"), state.alias("j"))
    asked = (rows.groupBy(*K, "job_id").agg(F.min("observed_at").alias("_first")).join(points, on=K)
             .filter(F.col("t") >= F.col("_first"))
             .select(*K, "job_id", F.col("t").alias("_at"), "point_id", F.lit(None).cast(polls.schema["j"].dataType).alias("j")))
    # polls at the very time asked come first, tied polls with the greatest state last
    order = Window.partitionBy(*K, "job_id").orderBy("_at", F.col("point_id").isNotNull(), "j")
    merged = polls.unionByName(asked).withColumn("j", F.last("j", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return merged.filter(F.col("point_id").isNotNull()).select(
        "point_id", *K, "job_id", *[F.col(f"j.{c}").alias(c) for c in JOB_COLUMNS[4:]])


# --- metrics -----------------------------------------------------------------

SERIES = K + ["node_id", "metric"]


def clean_metric_samples(samples: DataFrame, period: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Validated samples and the quarantined NULL-valued rows.

    One row per series and ``ts``: among conflicting samples the latest
    ``received_at`` wins, then the greater value. Late rows are kept.

    With ``period``, a function of ``ts``, samples also carry it as the column
    ``period`` and come partitioned by series and period, so that
    grouping by them needs no further shuffle.
    """
    quarantine = samples.filter(F.col("value").isNull())
    valid = samples.filter(F.col("value").isNotNull()).select(*SERIES, "ts", "value", "received_at")
    place = ["ts"] if period is None else ["period"]
    if period is not None:
        valid = valid.withColumn("period", period)
    # One shuffle and one sort, which holds each sample once and may spill; hash
    # aggregates would hold every sample twice, with its whole key. The time comes first in
    # the order because it tells most samples apart at once.
    same = Window.partitionBy("ts", "node_id", *K, "metric", *[c for c in place if c != "ts"])
    latest = F.row_number().over(same.orderBy(F.desc("received_at"), F.desc("value")))
    clean = (valid.repartition(*SERIES, *place).withColumn("_latest", latest).filter(F.col("_latest") == 1)
             .select(*SERIES, "ts", F.when(F.col("received_at").isNotNull(), F.col("value")).alias("value"), "received_at",
                     *[c for c in place if c != "ts"]))
    return clean, quarantine


def snapshot_as_of(history: DataFrame, keys: list[str], time_col: str, as_of=AS_OF) -> DataFrame:
    """The last observation of each key at or before ``as_of``, for any polled history.

    Rows that tie on the time are broken by the rest of the row (its greatest
    value), so the pick never depends on row order. Columns stay as they are.
    """
    rest = [c for c in history.columns if c not in (*keys, time_col)]
    rows = history.filter(F.col(time_col) <= lit_ts(as_of))
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.struct(F.col(time_col), *[F.col(c) for c in rest])).alias("r"),
                 F.max(time_col).alias(time_col))
            .select(*keys, time_col, *[F.col(f"r.{c}").alias(c) for c in rest])
            .select(*history.columns))
