"""Exclusion updates, mute rules, change-log events and registry inserts on hand-built rows."""

from __future__ import annotations

from builders import AS_OF, KEY, at, catalog, node, table
from fleetlens.operators import access
from fleetlens.operators.alerts import mute_rule_maintenance
from fleetlens.operators.changelog import change_log_events
from fleetlens.operators.exclusions import discover_nodes, update_exclusions, updated_config
from fleetlens.sources import user_requests

REQ = "cluster_name string, deployment_env string, region string, zones string"


def _requests(spark, zones):
    return spark.createDataFrame([(*KEY.values(), zones)], REQ)


def _elements(df):
    return [(r.position, r.azs, r.nodes, r.is_valid, r.rejected) for r in df.orderBy("position").collect()]


def test_exclusion_update_seeds_parses_clears_and_rejects(spark):
    empty = table(spark, "catalog_snapshots", [catalog(exclusions=[])])
    got = _elements(update_exclusions(empty, _requests(spark, " us-west-2b , us-west-2a,us-west-2b, ")))
    assert got == [(0, ["us-west-2a", "us-west-2b"], [], True, False)]
    config = table(spark, "catalog_snapshots", [catalog(exclusions=[(["us-west-2c"], [4], True),
                                                                     (["us-west-2a"], [], False)])])
    assert _elements(update_exclusions(config, _requests(spark, "None"))) == \
        [(0, [], [4], True, False), (1, ["us-west-2a"], [], False, False)]
    assert _elements(update_exclusions(config, _requests(spark, "us-west-2a,eu-west-1a"))) == \
        [(0, ["us-west-2c"], [4], True, True), (1, ["us-west-2a"], [], False, True)]


def test_discovery_uses_the_new_config_and_keeps_others(spark):
    nodes = table(spark, "node_status", [
        node(1, locality="region=us-west-2,az=us-west-2a", updated_at=at(33)),
        node(2, locality="region=us-west-2,az=us-west-2b", updated_at=at(33)),
        node(3, locality="region=us-west-2,az=us-west-2c", updated_at=at(600))])
    cat = table(spark, "catalog_snapshots", [catalog(exclusions=[([], [2], True)])])
    updates = update_exclusions(cat, _requests(spark, "us-west-2a"))
    found = discover_nodes(nodes, updated_config(cat, updates, AS_OF), AS_OF)
    assert sorted((r.node_id, r.age, r.excluded) for r in found.collect()) == [(1, 3, True), (2, 3, True)]


def _rule(slug, ends, comment=None):
    return {"slug": slug, "name": slug, "comment": comment, "label_matchers": [("cluster", "EXACT", "alpha_prod")],
            "starts_at": at(7200), "ends_at": ends}


def test_mute_rules_extend_or_remove_listed_rules_only(spark):
    rules = table(spark, "mute_rules", [_rule("a", at(60)), _rule("b", at(-60), "kept"), _rule("c", at(-600))])
    extended = {r.slug: (r.comment, r.ends_at, r.expired, r.changed)
                for r in mute_rule_maintenance(rules, ["a", "b", "zzz"], "extend", AS_OF).collect()}
    assert extended["a"][0] == "" and extended["a"][2:] == (True, True)
    assert extended["b"][0] == "kept" and extended["b"][3]
    assert extended["c"][3] is False and len(extended) == 3
    removed = sorted(r.slug for r in mute_rule_maintenance(rules, ["a", "zzz"], "remove", AS_OF).collect())
    assert removed == ["b", "c"]


def test_change_log_events_skip_staging_and_need_success(spark):
    def run(run_id, env, status, created, updated):
        return {**KEY, "deployment_env": env, "run_id": run_id, "account": "a", "operation_type": "repave",
                "operator_name": "o", "status": status, "created_at": created, "updated_at": updated}
    runs = table(spark, "maintenance_runs", [run("r1", "prod", "running", at(900), None),
                                              run("r1", "prod", "succeeded", at(900), at(100)),
                                              run("r2", "prod", "running", at(500), None),
                                              run("r3", "staging", "succeeded", at(400), at(50))])
    got = sorted((r.run_id, r.event, r.message) for r in change_log_events(runs).collect())
    assert got == [("r1", "complete", "Repave completed for cluster alpha"),
                   ("r1", "start", "Repave started for cluster alpha"),
                   ("r2", "start", "Repave started for cluster alpha")]


def test_registering_twice_inserts_nothing_new(spark):
    # Made-up manifest lines for the test.
    caps = table(spark, "text_captures", [{"capture_id": "c1", "source": "user_manifest", "object_key": "alpha",
                                           "deployment_env": "prod", "region": "us-west-2", "captured_at": at(60),
                                           "stdout": "readonly:orders:reporter\napp:orders:svc\n"}])
    registry = table(spark, "user_registry", [{**KEY, "account": "fleet-prod", "database_name": "billing",
                                               "role_name": "svc", "created_at": at(9000), "updated_at": at(9000)}])
    creds = table(spark, "credential_tags", [])
    missing = access.missing_users(user_requests(caps), registry)
    assert sorted((r.role_name, r.key_conflict) for r in missing.collect()) == [("reporter", False), ("svc", True)]
    first = access.register_users(registry, missing, access.credential_lookup(missing, creds), AS_OF)
    assert sorted(r.role_name for r in first.filter("is_new").collect()) == ["reporter"]
    again_registry = first.drop("is_new")
    again = access.missing_users(user_requests(caps), again_registry)
    assert [r.role_name for r in again.filter("NOT key_conflict").collect()] == []
