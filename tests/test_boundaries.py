"""Threshold boundaries and the decided edge cases, on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import AS_OF, KEY, at, catalog, group, instance, job, node, table
from fleetlens.functions import epoch
from fleetlens.operators import changefeeds as cf
from fleetlens.operators import checks, monitoring
from fleetlens.operators import repave as rp
from fleetlens.sources import scan_settings

NOW = epoch(AS_OF)


def _nanos(seconds_before: int) -> Decimal:
    return Decimal(NOW - seconds_before) * Decimal(1000000000)


def _clusters(spark):
    return spark.createDataFrame([tuple(KEY.values())], "cluster_name string, deployment_env string, region string")


def test_changefeed_rule_boundaries(spark):
    rows = [
        job(1, high_water_timestamp=_nanos(1799)),
        job(2, high_water_timestamp=_nanos(1800)),
        job(3, high_water_timestamp=_nanos(1800), description="... WITH initial_scan = 'only'"),
        job(4, status="paused", high_water_timestamp=_nanos(300)),
        job(5, status="paused", high_water_timestamp=_nanos(301)),
        job(6, status="failed", finished=at(3600)),
        job(7, running_status="retryable error: reset", high_water_timestamp=_nanos(600)),
        job(8, high_water_timestamp=None),
        job(9, high_water_timestamp=None, description="... initial_scan = 'only'",
            running_status="retryable error: reset"),
        job(10, status="succeeded", finished=at(60)),
        job(11, description="... INITIAL_SCAN = 'ONLY'", high_water_timestamp=_nanos(5000)),
    ]
    verdicts = cf.changefeed_verdicts(cf.changefeed_metrics(table(spark, "job_status", rows), AS_OF))
    got = {r.job_id: (r.rule, r.verdict) for r in verdicts.collect()}
    assert got == {1: (2, "PASS"), 2: (4, "FAIL"), 3: (3, "WARN"), 4: (9, "ELSE"), 5: (6, "FAIL"),
                   6: (9, "ELSE"), 7: (2, "PASS"), 8: (5, "FAIL"), 9: (8, "FAIL"), 10: (1, "PASS"),
                   11: (4, "FAIL")}


def test_recent_jobs_drops_a_job_finished_exactly_twelve_hours_ago(spark):
    rows = [job(1, job_type="BACKUP", status="succeeded", finished=at(12 * 3600)),
            job(2, job_type="BACKUP", status="succeeded", finished=at(12 * 3600 - 1)),
            job(3, job_type="BACKUP"),
            job(4, job_type="AUTO CREATE STATS")]
    got = sorted(r.job_id for r in cf.recent_jobs(table(spark, "job_status", rows), AS_OF).collect())
    assert got == [2, 3]


def test_job_snapshot_prefers_request_polls_on_ties(spark):
    t = at(100)
    rows = [job(1, observed_at=t, status="running"), job(1, observed_at=t, status="paused", poll_goal="pause"),
            job(1, observed_at=at(50), status="canceled"), job(2, observed_at=at(-10))]
    from fleetlens.sources import job_snapshot_as_of
    got = {r.job_id: r.status for r in job_snapshot_as_of(table(spark, "job_status", rows), at(80)).collect()}
    assert got == {1: "paused"}


def test_protected_timestamp_exactly_25_hours_is_not_stale(spark):
    records = [("exact", _nanos(90000), "t"), ("older", _nanos(90001), "t")]
    cat = table(spark, "catalog_snapshots", [catalog(protected_timestamps=records)])
    row = checks.protected_timestamp_check(_clusters(spark), cat, AS_OF).first()
    assert (row.check_result, row.details) == ("fail", ["older"])


def test_backup_schedule_counts(spark):
    def verdict(n_active, paused=1):
        sched = [(i, "backup_schedule", "ACTIVE", "@daily") for i in range(n_active)]
        sched += [(100 + i, "backup_schedule", "PAUSED", "@daily") for i in range(paused)]
        cat = table(spark, "catalog_snapshots", [catalog(schedules=sched)])
        return checks.backup_schedule_check(_clusters(spark), cat, AS_OF).first().check_result
    assert [verdict(n) for n in (0, 1, 2, 3)] == ["fail", "fail", "pass", "fail"]


def test_zone_config_parses_the_number(spark):
    def verdict(text):
        cat = table(spark, "catalog_snapshots", [catalog(zone_config=text)])
        r = checks.zone_config_check(_clusters(spark), cat, AS_OF).first()
        return r.check_result, r.details
    assert verdict("USING num_replicas = 5, gc.ttlseconds = 600") == ("pass", ["5"])
    assert verdict("USING num_replicas=50") == ("fail", ["50"])
    assert verdict(None) == ("fail", [])


def test_failed_collection_gives_error(spark):
    cat = table(spark, "catalog_snapshots", [catalog(collected_at=at(100), collection_error="timeout"),
                                             catalog(collected_at=at(5000))])
    r = checks.zone_config_check(_clusters(spark), cat, AS_OF).first()
    assert (r.check_result, r.details) == ("error", [])


def test_version_check_cases(spark):
    cat = table(spark, "catalog_snapshots", [catalog()])

    def verdict(nodes):
        r = checks.version_check(_clusters(spark), table(spark, "node_status", nodes), cat, AS_OF).first()
        return r.check_result, r.details
    assert verdict([node(1, server_version="22.2", build_tag="v23.1.2"), node(2, server_version="23.1",
                                                                           build_tag="v23.1.2")]) == ("fail", ["1"])
    assert verdict([node(1, server_version="22.2", build_tag="v22.2.9"),
                    node(2, server_version="22.2", build_tag="v22.2.13"),
                    node(10, server_version="22.2", build_tag="v22.2.9")]) == \
        ("fail", ["v22.2.13:2", "v22.2.9:1,10"])
    assert verdict([]) == ("pass", [])


def test_orphan_check_passes_equal_counts_with_different_addresses(spark):
    inst = table(spark, "instances", [instance("i-1", ip="10.0.0.1"), instance("i-2", ip="10.9.9.9")])
    nodes = table(spark, "node_status", [node(1), node(2)])
    cat = table(spark, "catalog_snapshots", [catalog()])
    r = checks.orphan_check(_clusters(spark), inst, nodes, cat, AS_OF).first()
    assert (r.check_result, r.details) == ("pass", ["i-2"])


def test_az_balance_counts_empty_zones(spark):
    inst = table(spark, "instances", [instance("i-1", "us-west-2a"), instance("i-2", "us-west-2b"),
                                      instance("i-3", "us-west-2c", state="stopped"),
                                      instance("i-4", "us-west-2c", state="terminated")])
    r = checks.az_balance_check(_clusters(spark), inst).first()
    assert (r.check_result, r.details) == ("pass", ["us-west-2a:1", "us-west-2b:1", "us-west-2c:1"])
    inst = table(spark, "instances", [instance("i-1", "us-west-2a")])
    assert checks.az_balance_check(_clusters(spark), inst).first().check_result == "fail"


def test_member_health_lists_unhealthy_and_standby(spark):
    g = table(spark, "scaling_groups", [group("alpha_prod-asg-1", [
        ("i-1", "us-west-2a", "Healthy", "InService"), ("i-2", "us-west-2b", "Unhealthy", "Standby"),
        ("i-3", "us-west-2c", "Healthy", "Standby")])])
    r = checks.member_health_check(_clusters(spark), g).first()
    assert r.details == ["standby:i-2", "standby:i-3", "unhealthy:i-2"]


def test_lb_health_check_states(spark):
    def verdict(balancer, health="Healthy"):
        g = table(spark, "scaling_groups", [group("alpha_prod-asg-1", [("i-1", "us-west-2a", health)],
                                                  balancer=balancer)])
        r = checks.lb_health_check(_clusters(spark), g).first()
        return r.check_result, r.details
    assert verdict(None) == ("skipped", [])
    assert verdict(("lb", [])) == ("pass", [])
    assert verdict(("lb", [("i-1", "OutOfService")])) == ("fail", ["i-1"])
    assert verdict(("lb", [("i-1", "OutOfService")]), health="Unhealthy") == ("pass", ["i-1"])


def test_volume_check_null_equals_null(spark):
    def vols(size, iops):
        return [("v-" + str(size) + str(iops), "io2", size, iops, None, "/dev/sdf"),
                ("v-boot", "gp2", 8, None, None, "/dev/xvda")]
    inst = table(spark, "instances", [instance("i-1", volumes=vols(500, None)), instance("i-2", volumes=vols(500, None)),
                                      instance("i-3", volumes=vols(750, None))])
    g = table(spark, "scaling_groups", [group("alpha_prod-asg-1", [("i-1", "a", "Healthy"), ("i-2", "b", "Healthy"),
                                                                   ("i-3", "c", "Healthy")])])
    r = checks.volume_mismatch_check(_clusters(spark), g, inst).first()
    assert (r.check_result, r.details) == ("fail", ["v-750None"])
    empty = table(spark, "instances", [instance("i-1")])
    assert checks.volume_mismatch_check(_clusters(spark), g, empty).first().check_result == "skipped"


def test_group_zone_balance(spark):
    balanced = [("i-%d" % i, "us-west-2" + "abc"[i % 3], "Healthy") for i in range(6)]
    two_zones = [("j-%d" % i, "us-west-2" + "ab"[i % 2], "Healthy") for i in range(6)]
    g = table(spark, "scaling_groups", [group("alpha_prod-asg-1", balanced), group("alpha_prod-asg-2", two_zones),
                                        group("alpha_prod-asg-3", [])])
    got = {r.group_name: (r.zone_count, r.balanced) for r in rp.group_az_distribution(g).collect()}
    assert got == {"alpha_prod-asg-1": (3, True), "alpha_prod-asg-2": (2, False), "alpha_prod-asg-3": (0, False)}


def test_min_capacity_plan(spark):
    g1 = group("alpha_prod-asg-1", [("i-1", "a", "Healthy")] * 3)
    g2 = group("alpha_prod-asg-2", [("j-1", "a", "Healthy")] * 2)
    g2["min_size"] = 2
    got = {r.group_name: r.new_min for r in rp.min_capacity_plan(table(spark, "scaling_groups", [g1, g2])).collect()}
    assert got == {"alpha_prod-asg-1": 2, "alpha_prod-asg-2": 2}


def _repave(spark, old_ids, request=None):
    return table(spark, "maintenance_runs", [{**KEY, "run_id": "run-1", "account": "fleet-prod",
                                             "operation_type": "repave", "operator_name": "op", "status": "running",
                                             "created_at": at(3600), "requested_capacity": request,
                                             "old_instance_ids": old_ids}])


def test_capacity_plan_boundaries(spark):
    members = [(f"i-{i}", "us-west-2" + "abc"[i % 3], "Healthy") for i in range(6)]
    g = table(spark, "scaling_groups", [group("alpha_prod-asg-1", members)])
    nodes = table(spark, "node_status", [node(i) for i in range(6)])
    old = [f"i-{i}" for i in range(6)]

    def plan(request):
        r = rp.capacity_plan(_repave(spark, old, request), g, nodes, AS_OF).first()
        return r.action, r.delta, r.waves, r.clears_old
    assert plan(None) == ("scale_out", 6, 2, False)
    assert plan(7) == ("reject_divisible", 0, 0, False)
    assert plan(3) == ("scale_in", 3, 0, False)
    assert plan(9) == ("scale_out", 3, 1, True)
    fewer = table(spark, "node_status", [node(i) for i in range(5)])
    assert rp.capacity_plan(_repave(spark, old), g, fewer, AS_OF).first().action == "reject_count"


def test_scale_in_quotas_by_zone(spark):
    members = [(f"i-{z}{i}", f"us-west-2{z}", "Healthy") for z in "abc" for i in range(3)]
    g = table(spark, "scaling_groups", [group("alpha_prod-asg-1", members)])
    inst = table(spark, "instances", [instance(m[0], m[1], launch=at(1000 * (10 - int(m[0][-1])))) for m in members])
    plan = _clusters(spark).withColumn("action", F.lit("scale_in")).withColumn("delta", F.lit(4))
    got = sorted((r.availability_zone, r.instance_id) for r in rp.scale_in_selection(plan, g, inst).collect())
    assert got == [("us-west-2a", "i-a0"), ("us-west-2a", "i-a1"), ("us-west-2b", "i-b0"), ("us-west-2c", "i-c0")]
    none = plan.withColumn("delta", F.lit(0))
    assert rp.scale_in_selection(none, g, inst).count() == 0


def _generations(spark, old, new):
    rows = [(*KEY.values(), n, f"i-{n}", "old") for n in old] + [(*KEY.values(), n, f"i-{n}", "new") for n in new]
    return spark.createDataFrame(rows, "cluster_name string, deployment_env string, region string, node_id bigint, "
                                       "instance_id string, generation string")


def test_connection_drain(spark):
    polls = [node(1, observed_at=at(600), sql_conns=2), node(2, observed_at=at(600), sql_conns=0),
             node(1, observed_at=at(540), sql_conns=1), node(2, observed_at=at(540), sql_conns=0)]
    r = rp.connection_drain(_generations(spark, [1, 2], [3]), table(spark, "node_status", polls), AS_OF).first()
    assert (r.outcome, r.pending) == ("drained", [])
    assert r.poll_minute.replace(tzinfo=None) == at(540).replace(tzinfo=None)
    stuck = [node(1, observed_at=at(600), sql_conns=2), node(2, observed_at=at(600), sql_conns=None)]
    r = rp.connection_drain(_generations(spark, [1, 2], [3]), table(spark, "node_status", stuck), AS_OF).first()
    assert (r.outcome, r.pending) == ("timeout", [1, 2])


def _store(counter):
    return [(1, {"range.snapshots.applied-initial": float(counter)})]


def test_hydration_needs_two_quiet_minutes(spark):
    def outcome(counters):
        polls = [node(7, observed_at=at(600 - 60 * i), stores=_store(c)) for i, c in enumerate(counters)]
        r = rp.hydration_progress(_generations(spark, [1], [7]), table(spark, "node_status", polls), AS_OF).first()
        return r.outcome, r.poll_minute.replace(tzinfo=None), r.pending
    done = outcome([100, 144, 188])
    assert done[0] == "done" and done[1] == at(480).replace(tzinfo=None, second=0)
    # The last minute is quiet but the one before is not: a timeout with nothing pending then.
    assert outcome([100, 145, 189])[0::2] == ("timeout", [])
    assert outcome([100, 145, 300])[0::2] == ("timeout", [7])


def test_sustained_cpu_exactly_threshold_is_not_exceeded(spark):
    samples = [{**KEY, "node_id": 1, "metric": "cpu_normalized", "ts": at(s), "value": 0.5, "received_at": at(s)}
               for s in range(0, 600, 30)]
    samples.append({**KEY, "node_id": 2, "metric": "cpu_normalized", "ts": at(5), "value": None,
                    "received_at": at(5)})
    r = monitoring.sustained_cpu(table(spark, "metric_samples", samples), AS_OF).first()
    assert (r.min_avg_cpu, r.exceeded) == (0.5, False)
    far = [{**KEY, "node_id": 1, "metric": "cpu_normalized", "ts": at(4000), "value": 0.9, "received_at": at(4000)}]
    r = monitoring.sustained_cpu(table(spark, "metric_samples", far), AS_OF).first()
    assert (r.min_avg_cpu, r.exceeded) == (None, False)


def test_setting_sizes_and_rate_plan(spark):
    def cat(reb, rec):
        return table(spark, "catalog_snapshots", [catalog(settings=[
            ("kv.snapshot_rebalance.max_rate", reb, "z", ""), ("kv.snapshot_recovery.max_rate", rec, "z", "")])])
    sizes = {r.value: r.value_mib for r in scan_settings(cat("1.0 GiB", "65536 KiB"), AS_OF).collect()}
    assert sizes == {"1.0 GiB": 1024.0, "65536 KiB": 64.0}
    assert monitoring.rate_throttle_plan(cat("9 MiB", "9 MiB"), AS_OF).first().new_rate_mib == 4
    assert monitoring.rate_throttle_plan(cat("64 MiB", "32 MiB"), AS_OF).first().action == "mismatch"
    assert monitoring.rate_throttle_plan(cat("1 MiB", "1 MiB"), AS_OF).first().new_rate_mib == 0


def test_cpu_throttle_decisions(spark):
    def decide(rate, cpu):
        samples = [{**KEY, "node_id": 1, "metric": "cpu_normalized", "ts": AS_OF - dt.timedelta(seconds=s), "value": cpu, "received_at": AS_OF} for s in range(-600, 900, 30)]
        c = table(spark, "catalog_snapshots", [catalog(collected_at=at(7200), settings=[
            ("kv.snapshot_rebalance.max_rate", rate, "z", ""), ("kv.snapshot_recovery.max_rate", rate, "z", "")])])
        r = monitoring.cpu_throttle_decision(table(spark, "metric_samples", samples), c, AS_OF).first()
        return r.action, r.new_rate_mib, r.alert
    assert decide("64 MiB", 0.25) == ("none", None, False)
    assert decide("8 MiB", 0.75) == ("alert", None, True)
    assert decide("1 MiB", 0.75) == ("alert", None, True)
    assert decide("64 MiB", 0.75) == ("throttle", 32, True)


def _attempts(spark, statuses):
    rows = [{"workflow_id": "hc-1", **KEY, "account": "fleet-prod", "check_type": "ptr_health_check",
             "attempt_seq": i, "started_at": at(1000 - i), "status": s} for i, s in enumerate(statuses, start=1)]
    return table(spark, "check_runs", rows)


def test_detach_batches_of_twelve_in_id_order(spark):
    members = [(f"i-{i:02d}", "us-west-2" + "abc"[i % 3], "Healthy") for i in range(16)]
    g = table(spark, "scaling_groups", [group("alpha_prod-asg-1", members)])
    old = [f"i-{i:02d}" for i in range(14)] + ["i-99"]
    rows = rp.member_batches(_repave(spark, old), g, "detach").orderBy("batch").collect()
    assert [(r.batch, len(r.instance_ids)) for r in rows] == [(1, 12), (2, 2)]
    assert rows[0].instance_ids[0] == "i-00" and rows[1].instance_ids == ["i-12", "i-13"]
    standby = [(f"s-{i}", "us-west-2a", "Healthy", "Standby") for i in range(4)]
    g2 = table(spark, "scaling_groups", [group("alpha_prod-asg-1", standby)])
    got = [(r.batch, r.instance_ids) for r in rp.member_batches(_repave(spark, []), g2, "standby").orderBy("batch")
           .collect()]
    assert got == [(1, ["s-0", "s-1", "s-2"]), (2, ["s-3"])]


def test_upgrade_plan_normalizes_target_and_picks_architecture(spark):
    runs = table(spark, "maintenance_runs", [
        {**KEY, "run_id": "up-1", "account": "a", "operation_type": "upgrade", "operator_name": "o",
         "status": "running", "created_at": at(900), "target_version": " V23.1.14 "},
        {**KEY, "run_id": "up-1", "account": "a", "operation_type": "upgrade", "operator_name": "o",
         "status": "running", "created_at": at(900), "updated_at": at(100), "target_version": " V23.1.14 "}])
    nodes = table(spark, "node_status", [node(5, build_tag="v23.1.14"), node(2, build_tag="v23.1.2"),
                                         node(9, build_tag="v23.1.14")])
    inst = table(spark, "instances", [instance("i-a", ip="10.0.0.5", itype="m6i.2xlarge"),
                                      instance("i-b", ip="10.0.0.2", itype="r6g.xlarge")])
    got = [(r.step, r.node_id, r.arch, r.target_version, r.needs_upgrade)
           for r in rp.upgrade_plan(runs, nodes, inst, AS_OF).orderBy("step").collect()]
    assert got == [(1, 2, "arm64", "v23.1.14", True), (2, 5, "amd64", "v23.1.14", False),
                   (3, 9, None, "v23.1.14", False)]


def test_cluster_identity_names(spark):
    from fleetlens.operators.fleet import cluster_identity

    long_name = "payments_ledger_history_archive"
    g = table(spark, "scaling_groups", [
        group("alpha_prod-asg-1", [], tag="alpha_prod"),
        group(f"{long_name}_prod-asg-2", [], tag=f"{long_name}_prod"),
        group("geo_worker_staging-asg-3", [], tag="geo_worker_staging")])
    got = {r.cluster_name: (r.canonical_name, r.tag, r.display_name, r.lb_name)
           for r in cluster_identity(g, hyphenate=["payments_"]).collect()}
    assert got["alpha"] == ("alpha", "alpha_prod", "alpha-prod", "alpha-prod")
    assert got[long_name] == ("payments-ledger-history-archive", f"{long_name}_prod",
                              "payments-ledger-history-archive-prod", "payments-ledger-history-archive-")
    assert got["geo_worker"][0] == "geo_worker" and got["geo_worker"][2] == "geo-worker-staging"


def test_scans_keep_empty_balancers_and_collapse_repeats(spark):
    from fleetlens.sources import scan_group_members, scan_lb_members, scan_scaling_groups

    with_lb = group("alpha_prod-asg-1", [("i-1", "us-west-2a", "Healthy"), ("i-1", "us-west-2a", "Healthy")],
                    balancer=("lb-1", [("i-1", "InService"), ("i-1", "InService")]))
    empty_lb = group("alpha_prod-asg-2", [], balancer=("lb-2", []))
    no_lb = group("alpha_prod-asg-3", [("i-3", "us-west-2c", "Healthy")])
    untagged = {**group("other-asg", []), "tags": [("team", "storage")]}
    g = table(spark, "scaling_groups", [with_lb, with_lb, empty_lb, no_lb, untagged])
    lb = sorted((r.group_name, r.lb_name, r.instance_id, r.state) for r in scan_lb_members(g).collect())
    assert lb == [("alpha_prod-asg-1", "lb-1", "i-1", "InService"), ("alpha_prod-asg-2", "lb-2", None, None)]
    assert sorted((r.group_name, r.instance_id) for r in scan_group_members(g).collect()) == \
        [("alpha_prod-asg-1", "i-1"), ("alpha_prod-asg-3", "i-3")]
    groups = {r.group_name: (r.member_count, r.has_balancer) for r in scan_scaling_groups(g).collect()}
    assert groups == {"alpha_prod-asg-1": (2, True), "alpha_prod-asg-2": (0, True), "alpha_prod-asg-3": (1, False)}


def test_preflight_gate_each_blocker_alone(spark):
    healthy_store = [(1, {"replicas": 10.0, "ranges.overreplicated": 0.0, "ranges.unavailable": 0.0,
                          "ranges.underreplicated": 0.0})]
    bad_store = [(1, {"replicas": 10.0, "ranges.underreplicated": 2.0})]

    def gate(jobs=(), lifecycle="InService", stores=healthy_store):
        j = table(spark, "job_status", list(jobs)) if jobs else table(spark, "job_status", [])
        g = table(spark, "scaling_groups", [group("alpha_prod-asg-1", [("i-1", "us-west-2a", "Healthy", lifecycle)])])
        n = table(spark, "node_status", [node(1, stores=stores)])
        r = rp.preflight_gate(_clusters(spark), j, g, n, AS_OF).first()
        return r.ready, [f for f in rp.PREFLIGHT_FLAGS if getattr(r, f)]

    assert gate() == (True, [])
    for job_type, flag in [("BACKUP", "backup_running"), ("RESTORE", "restore_running"),
                           ("SCHEMA CHANGE", "schema_change_running"), ("ROW LEVEL TTL", "ttl_running")]:
        assert gate(jobs=[job(1, job_type=job_type)]) == (False, [flag])
    assert gate(jobs=[job(1, status="paused")]) == (False, ["paused_feed"])
    assert gate(lifecycle="Standby") == (False, ["member_not_in_service"])
    assert gate(stores=bad_store) == (False, ["unhealthy_ranges"])
    assert gate(jobs=[job(1, job_type="BACKUP", status="succeeded", finished=at(60))]) == (True, [])


def test_descriptor_check(spark):
    def cap(node_id, stdout, stderr=None, cluster="alpha"):
        return {"capture_id": f"{cluster}-{node_id}", "source": "diagnostics", "object_key": f"{cluster}/{node_id}",
                **KEY, "cluster_name": cluster, "node_id": node_id, "captured_at": at(60), "stdout": stdout,
                "stderr": stderr}
    caps = table(spark, "text_captures", [
        cap(1, "checking descriptors\nNo problems found\n", "  \n"),
        cap(2, "checking descriptors\n"),
        cap(3, "No problems found", cluster="beta"), cap(4, "No problems found", "warning: slow", cluster="beta"),
        cap(5, "nothing here", cluster="gamma")])
    got = {r.cluster_name: (r.check_result, r.details) for r in checks.descriptor_check(caps).collect()}
    assert got == {"alpha": ("pass", ["2"]), "beta": ("fail", ["4"]), "gamma": ("fail", ["5"])}


def test_byte_sizes_in_every_unit(spark):
    values = ["1048576 B", "2048 KiB", " 3 MiB ", "0.5 GiB", "1 TiB", "64MiB", "64 mib", "5m0s", "true"]
    settings = [(f"s{i}", v, "z", "") for i, v in enumerate(values)]
    cat = table(spark, "catalog_snapshots", [catalog(settings=settings)])
    got = {r.value: r.value_mib for r in scan_settings(cat, AS_OF).collect()}
    assert got == {"1048576 B": 1.0, "2048 KiB": 2.0, " 3 MiB ": 3.0, "0.5 GiB": 512.0, "1 TiB": 1048576.0,
                   "64MiB": None, "64 mib": None, "5m0s": None, "true": None}


def test_mute_rule_plan_slugs_and_matchers(spark):
    from fleetlens.operators.alerts import mute_rule_plan

    runs = _repave(spark, ["i-1"]).withColumn("cluster_name", F.lit("pay_ledger"))
    rows = {r.kind: r for r in mute_rule_plan(runs, [("node_count_down", "Node count decreased")], AS_OF).collect()}
    r = rows["node_count_down"]
    assert r.slug == "pay-ledger-prod-node-count-down"
    assert (r.ends_at - r.starts_at).total_seconds() == 3600
    assert [(m.name, m.type, m.value) for m in r.matchers] == [
        ("cluster", "EXACT", "pay_ledger_prod"), ("description", "EXACT", "Node count decreased"),
        ("region", "EXACT", "us-west-2")]
