"""Persisted tables without a transactional format.

* An append-only log takes only keys it does not hold yet, partitioned by
  a column (the workflow id); rows whose key is already logged come back as
  conflicts instead of overwriting.
* A versioned table writes what is new in a version to its own folder beside
  the old ones and then adds a numbered commit that names the folders of the
  whole version. Nothing is overwritten: a job that stops midway leaves the last
  commit in force.

Both assume one writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


#: Errors of a read that mean that no file was ever written.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in NOTHING_WRITTEN:
            raise
        return None


#: Values of a column that are looked up one by one, at most.
FEW_VALUES = 1000


def rows_like(df: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """``df`` without partitions or row groups that can't share a value of ``column`` with ``rows``.

    Only a first cut: with more than ``FEW_VALUES`` distinct values all of ``df`` is kept.
    """
    values = [r[0] for r in rows.select(column).distinct().limit(FEW_VALUES + 1).collect()]
    return df if len(values) > FEW_VALUES else df.filter(F.col(column).isin([v for v in values if v is not None]))


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
                    partition_by: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Append the rows whose key is not logged yet; return (appended, conflicts).

    With ``partition_by``, one of the keys, only the partitions that the rows go to are looked at.
    """
    existing = read_if_exists(spark, path, rows.schema)
    if existing is None:
        appended, conflicts = rows, rows.limit(0)
    else:
        if partition_by in keys:
            existing = rows_like(existing, rows, partition_by)
        logged = existing.select(*keys).distinct()
        appended = rows.join(logged, on=keys, how="left_anti")
        conflicts = rows.join(logged, on=keys, how="left_semi")
        # Materialize both before writing: the joins read the folder being appended to.
        appended = appended.checkpoint(eager=True)
        conflicts = conflicts.checkpoint(eager=True)
    writer = appended.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return appended, conflicts


COMMITS = "commits"
#: ``parts`` names the folder of each bucket of the version, whichever version wrote it.
COMMIT_SCHEMA = "number bigint, buckets int, parts map<int,string>, batch string"
#: Parts that an upserted table is kept in, by the hash of its key.
BUCKETS = 16


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_exists(spark, f"{root}/{COMMITS}", COMMIT_SCHEMA)


def _newest(spark: SparkSession, root: str) -> Row | None:
    commits = _commits(spark, root)
    return None if commits is None else commits.agg(F.max(F.struct("number", "buckets")).alias("at"),
                                                    F.max_by("parts", "number").alias("parts")).first()


def _commit(spark: SparkSession, root: str, buckets: int, parts: dict[int, str], batch: str | None) -> None:
    newest = _newest(spark, root)
    number = 1 if newest is None or newest["at"] is None else newest["at"]["number"] + 1
    spark.createDataFrame([(number, buckets, parts, batch)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}")


def _new_version(root: str) -> str:
    return f"{root}/versions/{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, df: DataFrame, root: str, batch: str | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and publish it; return its path.

    ``batch`` names the input that the version took in; see ``is_applied``.
    """
    root = root.rstrip("/")
    version = _new_version(root)
    df.write.mode("error").parquet(version)
    _commit(spark, root, 1, {0: version}, batch)
    return version


def is_applied(spark: SparkSession, root: str, batch: str) -> bool:
    """Whether a published version of the table at ``root`` took in ``batch``."""
    commits = _commits(spark, root.rstrip("/"))
    return commits is not None and not commits.filter(F.col("batch") == batch).isEmpty()


def read_published(spark: SparkSession, root: str) -> DataFrame | None:
    """The currently published version of the table at ``root``, if any."""
    newest = _newest(spark, root.rstrip("/"))
    return None if newest is None or newest["parts"] is None else spark.read.parquet(*newest["parts"].values())


def upsert_version(spark: SparkSession, new_rows: DataFrame, root: str, keys: list[str], buckets: int = BUCKETS,
                   batch: str | None = None, spread_by: list[str] | None = None) -> DataFrame:
    """Publish ``current - keys(new_rows) + new_rows`` as the next version and return it.

    Rows are kept in ``buckets`` folders by the hash of their key, or of ``spread_by``
    for tables that are upserted by several keys with these columns in common.
    Only folders that ``new_rows`` fall into are read and written again; the next
    version shares the others with the last one. Another number of buckets than before, say
    for a table that has grown, writes the whole table once.
    """
    root = root.rstrip("/")
    columns, bucket = new_rows.columns, F.pmod(F.hash(*(spread_by or keys)), F.lit(buckets))
    new_rows = new_rows.checkpoint(eager=True)
    touched = [r[0] for r in new_rows.select(bucket).distinct().collect()]
    newest = _newest(spark, root)
    parts = {} if newest is None else newest["parts"]
    if not touched:
        if not parts:
            publish_version(spark, new_rows, root, batch)
        elif batch is not None:
            _commit(spark, root, newest["at"]["buckets"], parts, batch)
        return read_published(spark, root)
    same = bool(parts) and newest["at"]["buckets"] == buckets
    replaced = [path for number, path in parts.items() if not same or number in touched]
    table = new_rows
    if replaced:
        table = spark.read.parquet(*replaced).join(new_rows.select(*keys), on=keys, how="left_anti").unionByName(new_rows)
    version = _new_version(root)
    (table.select(*columns, bucket.alias("_bucket")).repartition("_bucket")
     .write.mode("error").partitionBy("_bucket").parquet(version))
    held = touched if same or not parts else [r[0] for r in spark.read.parquet(version).select("_bucket").distinct().collect()]
    kept = parts if same else {}
    _commit(spark, root, buckets, {**kept, **{number: f"{version}/_bucket={number}" for number in held}}, batch)
    return read_published(spark, root)


def write_csv(df: DataFrame, path: str) -> str:
    """CSV files with a header row each under ``path``; quotes are doubled, as CSV readers expect."""
    df.write.mode("error").options(header=True, quote='"', escape='"').csv(path)
    return path


def write_json_lines(df: DataFrame, path: str) -> str:
    """One JSON object per row; NULL fields are omitted, as optional fields should be."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode("error").text(path)
    return path
