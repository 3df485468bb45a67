"""Boundary cases of repave plans, keyed reads, as-of merges and resumed workflows, on hand-built rows."""

from __future__ import annotations

import os

import pytest

from builders import AS_OF, KEY, at, group, instance, job, node, table
from conftest import data_root
from fleetlens.operators import checks, repave as rp
from fleetlens.plans.health import health_check_resume
from fleetlens.sinks.store import append_new_keys
from fleetlens.sources import FleetTables, jobs_as_of_each, scan_catalog
from fleetlens.streaming.workflow_state import apply_attempt_batch, workflow_state_table

PLACE = tuple(KEY.values())
CLUSTER = "cluster_name string, deployment_env string, region string"


def repave(**fields) -> dict:
    return {**KEY, "run_id": "r1", "account": "a", "operation_type": "repave", "operator_name": "o", "status": "running",
            "created_at": at(3000), "old_instance_ids": ["i-2"], **fields}


@pytest.mark.parametrize("observed, converged", [
    (None, None), ([], False), (["i-3", "i-3", "i-4"], True), (["i-3"], False), (["i-3", "i-4", "i-1"], False), ("other", None)])
def test_refresh_converges_when_the_balancer_holds_the_new_members(spark, observed, converged):
    members = [(f"i-{n}", "us-west-2a", "Healthy") for n in (1, 2, 3, 4)]
    groups = table(spark, "scaling_groups", [group("alpha_prod-asg-1", members, balancer=("lb", [("i-1", "InService")]))])
    seen = None
    if observed is not None:
        row = ("beta", *PLACE[1:], ["i-3", "i-4"]) if observed == "other" else (*PLACE, observed)
        seen = spark.createDataFrame([row], f"{CLUSTER}, instance_ids array<string>")
    found = rp.lb_refresh_plan(table(spark, "maintenance_runs", [repave()]), groups, seen).collect()
    assert {(r.instance_id, r.action, r.converged) for r in found} == {
        ("i-1", "deregister", converged), ("i-3", "register", converged), ("i-4", "register", converged)}


def test_volumes_of_untagged_members_do_not_count(spark):
    def volume(name, size):
        return (name, "gp2", size, None, None, "/dev/sdb")
    untagged = {**instance("i-0", volumes=[volume("v-0", 999)]), "tags": [("team", "x")]}
    rows = table(spark, "instances", [untagged, instance("i-1", volumes=[volume("v-1", 100)]), instance("i-2", volumes=[volume("v-2", 100)])])
    groups = table(spark, "scaling_groups", [group("alpha_prod-asg-1", [(f"i-{n}", "us-west-2a", "Healthy") for n in range(3)])])
    r = checks.volume_mismatch_check(spark.createDataFrame([PLACE], CLUSTER), groups, rows).first()
    assert (r.check_result, r.details) == ("pass", [])


def test_untagged_members_are_scaled_in_last(spark):
    old = {**instance("i-0", launch=at(900_000)), "tags": []}
    rows = table(spark, "instances", [old, instance("i-1", launch=at(100)), instance("i-2", launch=at(200))])
    groups = table(spark, "scaling_groups", [group("alpha_prod-asg-1", [(f"i-{n}", "us-west-2a", "Healthy") for n in range(3)])])
    plan = spark.createDataFrame([PLACE], CLUSTER)
    assert [r.instance_id for r in rp.scale_in_selection(plan, groups, rows, 6).orderBy("zone_rank").collect()] == ["i-2", "i-1"]


def stores(count: float):
    return [(1, {"range.snapshots.applied-initial": float(count)})]


def test_hydration_minutes_are_those_of_the_whole_cluster(spark):
    generations = spark.createDataFrame([(*PLACE, 1, "old"), (*PLACE, 7, "new")], f"{CLUSTER}, node_id bigint, generation string")
    # the new node is polled at minutes 90 and 95 only; the old one in between, so they don't follow each other
    polls = [node(1, observed_at=at(60 * m), stores=stores(0)) for m in range(80, 100)]
    polls += [node(7, observed_at=at(60 * m), stores=stores(5)) for m in (90, 85)]
    r = rp.hydration_progress(generations, table(spark, "node_status", polls), AS_OF).first()
    assert (r.outcome, r.pending) == ("timeout", [7])
    early = polls + [node(7, observed_at=at(60 * 84), stores=stores(5))]
    assert rp.hydration_progress(generations, table(spark, "node_status", early), AS_OF).first().outcome == "done"
    # ten minutes from the old node's first poll end before the new node is quiet
    assert rp.hydration_progress(generations, table(spark, "node_status", early), AS_OF, timeout_minutes=10).first().outcome == "timeout"


def test_jobs_as_of_many_times(spark):
    rows = [job(1, observed_at=at(s), status=status, poll_goal=goal) for s, status, goal in [
        (500, "running", None), (400, "paused", None), (400, "failed", None), (400, "canceled", "pause"), (100, "running", None)]]
    rows += [job(2, observed_at=at(300)), job(3, observed_at=at(500), cluster_name="other")]
    points = spark.createDataFrame([(*PLACE, f"p{s}", at(s)) for s in (600, 500, 401, 400, 50)] + [(*PLACE, "again", at(50))],
                                   f"{CLUSTER}, point_id string, t timestamp")
    found = {(r.point_id, r.job_id): r.status for r in jobs_as_of_each(table(spark, "job_status", rows), points).collect()}
    assert found == {("p500", 1): "running", ("p401", 1): "running", ("p400", 1): "canceled", ("p50", 1): "running",
                     ("p50", 2): "running", ("again", 1): "running", ("again", 2): "running"}


def test_keys_reach_the_scan(spark):
    tables = FleetTables(spark, os.path.join(data_root(), "sf0.001"))
    name = tables.job_status.first().cluster_name
    keys = spark.createDataFrame([(name, "running"), (name, "running"), (None, "paused"), ("Nobody", "paused")], "cluster_name string, status string")
    found = scan_catalog(tables.job_status, keys)
    assert found.columns == tables.job_status.columns
    assert found.count() == tables.job_status.where(f"cluster_name = '{name}' and status = 'running'").count() > 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "In(cluster_name" in plan.split("PushedFilters")[1]
    assert scan_catalog(tables.job_status, keys.limit(0)).count() == 0


def test_a_replayed_batch_publishes_nothing(spark, tmp_path):
    rows = [{"workflow_id": "hc", **KEY, "account": "a", "check_type": "ptr_health_check", "attempt_seq": i, "started_at": at(9), "status": "Failure"}
            for i in (1, 2)]
    root = str(tmp_path / "state")
    for name in ("0", "0", "1"):
        apply_attempt_batch(spark, table(spark, "check_runs", rows[:1] if name == "0" else rows[1:]), root, name)
    assert spark.read.parquet(f"{root}/state/commits").count() == 2
    assert [(r.attempt_seq, r.retry_count) for r in workflow_state_table(spark, root).collect()] == [(2, 1)]


def test_an_append_looks_only_at_its_partitions(spark, tmp_path):
    path = str(tmp_path / "log")
    rows = spark.createDataFrame([("w1", 1), ("w2", 1)], "workflow_id string, k int")
    append_new_keys(spark, rows, path, ["workflow_id", "k"], "workflow_id")
    spark.createDataFrame([("not a number",)], "k string").write.parquet(f"{path}/workflow_id=w3")  # can't be read as k
    new, old = append_new_keys(spark, rows.where("workflow_id = 'w2'").union(spark.createDataFrame([("w2", 5)], rows.schema)), path,
                               ["workflow_id", "k"], "workflow_id")
    assert (new.collect(), old.collect()) == ([("w2", 5)], [("w2", 1)])
