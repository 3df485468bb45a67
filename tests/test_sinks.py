"""Persisted tables: append-only logs and published versions."""

from __future__ import annotations

import tempfile

from fleetlens.session import shared_dir
from fleetlens.sinks.store import append_new_keys, publish_version, read_published, upsert_version


def _rows(spark, items):
    return spark.createDataFrame(items, "workflow_id string, k string, v string")


def test_append_only_log_keeps_first_value_and_reports_conflicts(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    append_new_keys(spark, _rows(spark, [("w1", "a", "1"), ("w1", "b", "1")]), path, ["workflow_id", "k"], "workflow_id")
    appended, conflicts = append_new_keys(spark, _rows(spark, [("w1", "a", "2"), ("w2", "a", "3")]), path,
                                          ["workflow_id", "k"], "workflow_id")
    assert sorted(tuple(r) for r in appended.collect()) == [("w2", "a", "3")]
    assert sorted(tuple(r) for r in conflicts.collect()) == [("w1", "a", "2")]
    log = spark.read.parquet(path)
    assert sorted((r.workflow_id, r.k, r.v) for r in log.collect()) == [("w1", "a", "1"), ("w1", "b", "1"),
                                                                       ("w2", "a", "3")]
    again, _ = append_new_keys(spark, _rows(spark, [("w2", "a", "3")]), path, ["workflow_id", "k"], "workflow_id")
    assert again.count() == 0


def test_versions_are_published_and_upserts_are_idempotent(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    assert read_published(spark, root) is None
    first = publish_version(spark, _rows(spark, [("w1", "a", "1")]), root)
    assert read_published(spark, root).count() == 1
    new = _rows(spark, [("w1", "a", "2"), ("w1", "b", "1")])
    once = sorted(tuple(r) for r in upsert_version(spark, new, root, ["workflow_id", "k"]).collect())
    twice = sorted(tuple(r) for r in upsert_version(spark, new, root, ["workflow_id", "k"]).collect())
    assert once == twice == [("w1", "a", "2"), ("w1", "b", "1")]
    assert spark.read.parquet(first).count() == 1


def test_upsert_writes_only_the_buckets_of_its_rows(spark):
    root = shared_dir(spark, "bucketed")
    upsert_version(spark, _rows(spark, [(f"w{i}", "a", "1") for i in range(200)]), root, ["workflow_id"])
    before = set(read_published(spark, root).inputFiles())
    table = upsert_version(spark, _rows(spark, [("w7", "a", "2"), ("new", "b", "1")]), root, ["workflow_id"])
    after = set(table.inputFiles())
    assert len(before) == 16 and len(before & after) >= 14
    assert {r[0]: r[2] for r in table.collect()} == {**{f"w{i}": "1" for i in range(200)}, "w7": "2", "new": "1"}
    fewer = upsert_version(spark, _rows(spark, [("w8", "a", "3")]), root, ["workflow_id"], buckets=4)
    assert len(fewer.inputFiles()) == 4 and fewer.count() == 201
    assert upsert_version(spark, _rows(spark, []), root, ["workflow_id"]).count() == 201


def test_first_upsert_without_rows_keeps_the_columns(spark):
    table = upsert_version(spark, _rows(spark, []), shared_dir(spark, "nothing"), ["workflow_id"])
    assert table.columns == _rows(spark, []).columns and table.count() == 0
