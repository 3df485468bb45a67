"""Node generations, replacement plans, resumed checks and access plans on hand-built rows."""

from __future__ import annotations

import pytest

from builders import AS_OF, KEY, at, group, instance, job, node, table
from fleetlens.functions.reuse import computed_once
from fleetlens.operators import access, changefeeds as cf, fleet, repave as rp
from fleetlens.plans.repave import changefeed_snapshot

CLUSTER = "cluster_name string, deployment_env string, region string"
PLACE = tuple(KEY.values())


def _run(run_id="r1", old=("i-1", "i-2"), created=3600, **fields):
    return {**KEY, "run_id": run_id, "account": "fleet-prod", "operation_type": "repave", "operator_name": "o",
            "status": "running", "created_at": at(created), "old_instance_ids": list(old), **fields}


@pytest.fixture
def generations(spark):
    """Nodes 1 and 2 are old and 3 is new; node 4 has no instance, and a terminated instance had the address of 3."""
    instances = table(spark, "instances", [
        *[instance(f"i-{n}", ip=f"10.0.0.{n}") for n in (1, 2, 3, 50)], instance("i-0", ip="10.0.0.3", state="terminated")])
    nodes = table(spark, "node_status", [node(n) for n in (1, 2, 3, 4)])
    mapped = fleet.instance_node_map(instances, nodes, AS_OF)
    assert {r.instance_id: r.node_id for r in mapped.collect()} == {"i-1": 1, "i-2": 2, "i-3": 3, "i-50": None}
    return fleet.replacement_nodes(table(spark, "maintenance_runs", [_run(old=("i-1", "i-2", "i-9"))]), instances, nodes, AS_OF)


def test_generations_and_cron_target(generations):
    assert sorted((r.node_id, r.instance_id, r.generation) for r in generations.collect()) == [
        (1, "i-1", "old"), (2, "i-2", "old"), (3, "i-3", "new")]
    assert [r.node_id for r in rp.cron_target_node(generations).collect()] == [3]


@pytest.mark.parametrize("unavailable", [0, 1])
def test_decommission_goes_by_version(spark, generations, unavailable):
    stores = [(1, {"ranges.unavailable": float(unavailable)})]
    nodes = table(spark, "node_status", [node(1, server_version="22.2"), node(2), node(3, stores=stores)])
    found = rp.decommission_batches(generations, nodes, AS_OF).collect()
    assert sorted((r.major_version, r.node_ids, r.host_node_id, r.blocked) for r in found) == [
        ("22.2", [1], 2, bool(unavailable)), ("23.1", [2], 2, bool(unavailable))]


def test_drain_ends_at_its_time_limit(spark, generations):
    # the old nodes drain 30 minutes after the cluster's first poll
    polls = [node(n, observed_at=at(3000 - 60 * i), sql_conns=0 if i >= 30 else 5) for n in (1, 2, 3) for i in range(40)]
    nodes = table(spark, "node_status", polls)
    drained = rp.connection_drain(generations, nodes, AS_OF).first()
    assert (drained.outcome, drained.poll_minute.replace(tzinfo=None)) == ("drained", at(1200).replace(tzinfo=None))
    late = rp.connection_drain(generations, nodes, AS_OF, timeout_minutes=30).first()
    assert (late.outcome, late.pending, late.poll_minute.replace(tzinfo=None)) == ("timeout", [1, 2], at(1260).replace(tzinfo=None))


def test_coordinators_go_round_the_new_nodes(spark):
    nodes = spark.createDataFrame([(*PLACE, 1, "old"), (*PLACE, 5, "new"), (*PLACE, 3, "new")],
                                  f"{CLUSTER}, node_id bigint, generation string")
    moves = spark.createDataFrame([(*PLACE, 12, 3), (*PLACE, 10, 1), (*PLACE, 11, None)], f"{CLUSTER}, job_id bigint, coordinator_id bigint")
    found = sorted((r.job_id, r.target_node, r.on_old_node) for r in cf.coordinator_plan(moves, nodes).collect())
    assert found == [(10, 3, True), (11, 5, False), (12, 3, False)]
    nowhere = cf.coordinator_plan(moves, nodes.filter("generation = 'old'")).collect()
    assert [r.target_node for r in nowhere] == [None] * 3


def test_drift_since_the_saved_state(spark):
    runs = table(spark, "maintenance_runs", [_run("r0", created=9000, status="succeeded"), _run("r1")])
    before = [job(i, observed_at=at(10000), status=s) for i, s in enumerate(["running", "running", "paused", "running", "running"], 1)]
    now = [job(i, status=s) for i, s in enumerate(["paused", "failed", "paused", "canceled", "running"], 1)]
    jobs = table(spark, "job_status", before + now)
    saved = changefeed_snapshot(runs, jobs)
    assert sorted((r.workflow_id, r.job_id) for r in saved.collect()) == [(w, i) for w in ("r0", "r1") for i in range(1, 6)]
    current = changefeed_snapshot(runs, jobs, fleet.repaves_in_progress(runs))
    found = cf.changefeed_drift(current, jobs, AS_OF).collect()
    assert sorted((r.workflow_id, r.job_id, r.drift, r.gate) for r in found) == [
        ("r1", 1, "paused", "failed"), ("r1", 2, "failed", "failed"), ("r1", 4, "unexpected", "failed")]


def test_balancer_takes_new_members_and_drops_present_ones(spark):
    members = [(f"i-{n}", "us-west-2a", "Healthy") for n in (1, 2, 3)]
    groups = table(spark, "scaling_groups", [group("alpha_prod-asg-1", members, balancer=("lb", [("i-1", "InService")]))])
    found = rp.lb_refresh_plan(table(spark, "maintenance_runs", [_run()]), groups).collect()
    assert sorted((r.instance_id, r.action) for r in found) == [("i-1", "deregister"), ("i-3", "register")]


@pytest.mark.parametrize("state", ["InService", "Pending"])
def test_scale_out_is_ready_once_new_members_serve(spark, state):
    members = [("i-1", "us-west-2a", "Healthy"), ("i-2", "us-west-2a", "Healthy"), ("i-3", "us-west-2b", "Healthy", state)]
    groups = table(spark, "scaling_groups", [group("alpha_prod-asg-1", members)])
    r = rp.scale_out_readiness(table(spark, "maintenance_runs", [_run()]), groups).first()
    assert (r.new_ids, r.growth, r.ready) == (["i-3"], 1, state == "InService")


def test_credentials_and_grants_of_missing_users(spark):
    def credential(name, description, client="reporter"):
        tags = {"db_cluster": "alpha", "deployment_env": "prod", "cred_type": access.CERT_CREDENTIAL_TYPE, "client": client}
        return {"credential_id": name, "name": name, "description": description, "tags": list(tags.items()), "created_at": at(60)}
    # made-up identifiers; the last seven characters are the suffix
    creds = table(spark, "credential_tags", [credential("a-000001x", "DEPRECATED copy"), credential("c-000003x", ""),
                                             credential("b-000002x", ""), credential("a-000000x", "", "other")])
    missing = spark.createDataFrame([(*PLACE, "fleet-prod", "readonly", "orders", "reporter", False),
                                     (*PLACE, "fleet-prod", "readonly", "orders", "taken", True)],
                                    f"{CLUSTER}, account string, user_type string, database_name string, role_name string, key_conflict boolean")
    found = access.credential_lookup(missing, creds).collect()
    assert [(r.role_name, r.credential_id, r.credential_link) for r in found] == [("reporter", "b-000002x", "b-")]
    write = sorted(access.WRITE_PRIVILEGES)[0]
    policy = spark.createDataFrame([("readonly", "table", "SELECT", False), ("readonly", "table", write, False), ("app", "table", write, True)],
                                   "user_type string, scope string, privilege string, is_default boolean")
    grants = access.role_grants(missing, policy).collect()
    assert sorted((r.role_name, r.privilege, r.write_on_readonly) for r in grants) == sorted([("reporter", "SELECT", False), ("reporter", write, True)])


def test_only_small_tables_are_broadcast(spark):
    rows, history = spark.range(10), spark.range(100_000).selectExpr("id", "id % 7 AS other")
    def plan(limit):
        return history.join(computed_once(rows, limit), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan(10) and "strategy=broadcast" not in plan(9)
