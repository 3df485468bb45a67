"""The fleet report equals the union of the standalone checks, and its plan stays lean."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from fleetlens import runs

CHECKS = ["version_check", "protected_timestamp_check", "lb_health_check", "az_balance_check",
          "zone_config_check", "backup_schedule_check", "orphan_check", "changefeed_check",
          "member_health_check"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_is_the_union_of_the_checks(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    report = runs.run_fleet_health_report(spark, data_dir)
    union = None
    for position, name in enumerate(CHECKS, start=1):
        part = getattr(runs, f"run_{name}")(spark, data_dir).withColumn("position", F.lit(position))
        union = part if union is None else union.unionByName(part)
    union = union.select(*report.columns)
    assert report.exceptAll(union).count() == 0
    assert union.exceptAll(report).count() == 0


def test_report_plan_reads_each_input_once_and_has_no_python(spark, sf001):
    plan = runs.run_fleet_health_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|CartesianProduct", plan)
    for table in ("node_status", "job_status", "catalog_snapshots", "instances"):
        assert len(re.findall(rf"{table}\.parquet", plan)) <= 1, table
