"""A health-check workflow rerun with the same id appends nothing and returns the same rows."""

from __future__ import annotations

import os
import tempfile

from conftest import data_root
from fleetlens.plans.health import health_check_workflow
from fleetlens.sources import FleetTables


def test_rerun_appends_nothing(spark):
    tables = FleetTables(spark, os.path.join(data_root(), "sf0.001"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = health_check_workflow(tables, out, "hc-rerun")
    rows = sorted(tuple(r) for r in first["results"].collect())
    log_size = spark.read.parquet(f"{out}/check_log").count()
    second = health_check_workflow(tables, out, "hc-rerun")
    assert second["appended"].count() == 0
    assert second["conflicts"].count() == len(rows)
    assert sorted(tuple(r) for r in second["results"].collect()) == rows
    assert spark.read.parquet(f"{out}/check_log").count() == log_size
    state = second["state"].collect()
    assert {(r.check_type, r.status, r.retry_count) for r in state} == {("asg_health_check", "Success", 0)}
