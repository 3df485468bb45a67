"""Periods, conflicts, capacity, backfill and the stored histories, each against
rows worked out by hand. All clusters, people and responses here are made up for the tests.
"""

from __future__ import annotations

import json

from builders import AS_OF, KEY, at, catalog, job, node, table
from fleetlens.operators import periods
from fleetlens.operators.trends import capacity_review
from fleetlens.plans.metric_backfill import metric_backfill
from fleetlens.plans.settings_history import load_collections
from fleetlens.plans.workflow_events import log_events
from fleetlens.schemas import K
from fleetlens.session import shared_dir

MINUTE = 60


def test_range_incidents_bridge_missed_polls(spark):
    def poll(minutes_ago, count, node_id=1, seconds=0):
        return node(node_id, observed_at=at(minutes_ago * MINUTE - seconds), stores=[(1, {"ranges.unavailable": count}), (2, None)])

    polls = [poll(60, 2.0), poll(60, 3.0, node_id=2), poll(55, 1.0), poll(49, 4.0), poll(30, 5.0), poll(30, 0.0, seconds=20), poll(5, 1.0)]
    rows = periods.range_incidents(table(spark, "node_status", polls + polls[:1]), AS_OF).orderBy("started_at").collect()
    assert [(r.problem, r.bad_minutes, r.peak, r.ongoing) for r in rows] == [
        ("unavailable", 2, 5.0, False), ("unavailable", 1, 4.0, False), ("unavailable", 1, 1.0, True)]


def test_changefeed_slo_ends_a_breach_where_nothing_holds(spark):
    trend = spark.createDataFrame(
        [(*KEY.values(), 1, at(ago), status, latency) for ago, status, latency in (
            (20_000, "running", -1800), (19_000, "running", -1801), (18_000, "running", -10),
            (12_000, "running", -5000), (6_000, "paused", -5000), (5_000, "failed", -5000), (4_000, "running", None))]
        + [(*KEY.values(), 2, at(100), "succeeded", -9000)],
        ", ".join(f"{k} string" for k in K) + ", job_id long, observed_at timestamp, status string, latency long")
    first, second = periods.changefeed_slo(trend, AS_OF).orderBy("job_id").collect()
    # held: 1000 + 1000 late, 3600 in time, 3600 late and a gap, 1000 late
    assert (first.measured_s, first.late_s, first.breaches, first.longest_breach_s) == (10_200.0, 6_600.0, 3, 3600.0)
    assert round(first.within_share, 6) == round(1 - 6600 / 10200, 6)
    assert (second.measured_s, second.within_share, second.breaches, second.longest_breach_s) == (0.0, None, 0, 0.0)


def test_exclusion_periods_follow_whole_sets(spark):
    asked = [("a", 9, "ann", "us-west-2a, us-west-2b,"), ("b", 8, "bob", "us-west-2b"), ("c", 7, "cy", "us-west-2z"),
             ("d", 6, "dee", "us-west-2a,us-west-2b"), ("e", 6, "eve", " none "), ("f", 5, "flo", "us-west-2b ,us-west-2b")]
    requests = table(spark, "exclusion_requests", [
        {**KEY, "request_id": i, "requested_at": at(hours * 3600), "requested_by": who, "zones": zones} for i, hours, who, zones in asked])
    rows = periods.exclusion_periods(requests, AS_OF).orderBy("started_at", "zone").collect()
    assert [(r.zone[-1], r.excluded_by, r.hours, r.ended_at is None) for r in rows] == [
        ("a", "ann", 1.0, False), ("b", "ann", 3.0, False), ("b", "flo", 5.0, True)]


def test_maintenance_conflicts_of_jobs_and_runs(spark):
    def run(name, operation, start, end=None):
        return {**KEY, "run_id": name, "operation_type": operation, "created_at": at(start), "status": "failed" if end else "running",
                "updated_at": at(end) if end else None}

    runs = table(spark, "maintenance_runs", [run("r", "repave", 20_000), run("u", "upgrade", 15_000, 8_000), run("v", "upgrade", 8_000, 7_000),
                                             run("x", "health_check", 9_000), run("empty", "upgrade", 9_000, 9_000)])
    jobs = table(spark, "job_status", [job(5, job_type="BACKUP", observed_at=at(s)) for s in (21_000, 14_000, 8_000)]
                 + [job(6, job_type="BACKUP", status="paused", observed_at=at(9_000)), job(7, observed_at=at(9_000))])
    rows = periods.maintenance_conflicts(runs, jobs, AS_OF).collect()
    assert sorted((r.run_id, r.kind, r.subject, r.first_seen.timestamp(), r.last_seen.timestamp()) for r in rows) == sorted(
        (a, kind, b, at(first).timestamp(), at(last).timestamp()) for a, kind, b, first, last in (
            ("r", "job", "5", 14_000, 8_000), ("u", "job", "5", 14_000, 14_000), ("v", "job", "5", 8_000, 8_000),
            ("r", "run", "u", 15_000, 8_000), ("u", "run", "r", 15_000, 8_000), ("r", "run", "v", 8_000, 7_000), ("v", "run", "r", 8_000, 7_000)))


def test_capacity_review_weighs_nodes_alike(spark):
    samples = [(1, 900, 0.5), (1, 890, 0.7), (2, 900, 1.0), (1, 600, 0.8), (2, 600, 0.8), (1, 300, 0.1)]
    feed = table(spark, "metric_samples", [{**KEY, "node_id": n, "metric": "cpu_normalized", "ts": at(ago), "value": v, "received_at": at(ago)}
                                           for n, ago, v in samples])
    row = capacity_review(feed, AS_OF).first()
    assert (row.nodes, row.peak_load, row.needed, row.change) == (1, 1.6, 6, 5)
    assert row.peak_at.timestamp() == at(900).timestamp()  # the earlier of two equal loads


def test_metric_backfill_fills_gaps_and_gives_reasons(spark):
    now = int(AS_OF.timestamp())

    def body(*elements, status="success"):
        return json.dumps({"status": status, "data": {"result": [{"metric": {"node_id": n}, "value": [t, v]} for n, t, v in elements]}})

    bodies = [("a", body(("1", now - 500, "0.5"), ("1", now - 560, "0.6"), (2, str(now - 100), 0.7), ("x", now, "1"), ("3", now, "NaN"), ("3", None, "1"))),
              ("b", body(("1", now - 500, "0.9"))), ("c", body(status="error")), ("d", body(("1", now, "1"))[:-9]), ("e", None)]
    responses = table(spark, "metric_responses", [{**KEY, "response_id": i, "metric": "cpu_normalized", "requested_at": at(10), "body": b} for i, b in bodies])
    feed = table(spark, "metric_samples", [{**KEY, "node_id": 1, "metric": "cpu_normalized", "ts": at(ago), "value": v, "received_at": at(0)}
                                           for ago, v in ((619, 0.1), (440, 0.1), (500, None))])
    added, rejects = metric_backfill(responses, feed)
    assert sorted((r.node_id, now - int(r.ts.timestamp()), r.value, r.response_id) for r in added.collect()) == [(1, 500, 0.9, "b"), (2, 100, 0.7, "a")]
    assert sorted((r.response_id, r.reason) for r in rejects.collect()) == [
        ("a", "node_id is no integer"), ("a", "time is no number"), ("a", "value is no finite number"),
        ("c", "status error"), ("d", "invalid JSON"), ("e", "no body")]


def test_settings_history_is_the_same_however_it_is_loaded(spark):
    def collected(hours, cluster="alpha", **settings):
        listed = [(name, value, "s", None) for name, value in settings.items()]
        return catalog(cluster_name=cluster, collected_at=at(hours * 3600), settings=listed)

    rows = [collected(9, a="1", b="1"), collected(8, a="1", b="2"), collected(7, a="1"), collected(6, a="1", b="2", c=None), collected(5),
            collected(4, a="1", c=None), collected(7, "beta", a="1"), collected(3, "beta", a="1", d="5")]
    broken = {**collected(2, a="9"), "collection_error": "timeout"}
    whole = load_collections(spark, table(spark, "catalog_snapshots", [*rows, broken, rows[0]]), shared_dir(spark, "at-once"))
    expected = sorted(map(str, whole.collect()))
    assert sum("alpha" in r for r in expected) == 7 and sum("beta" in r for r in expected) == 2
    # in order, with an old collection again, and with one that arrives late
    for name, loads in {"in-order": (rows[:2], rows[2:4] + rows[:1], rows[4:7], rows[7:]), "late": (rows[:1] + rows[2:3], rows[3:], rows[1:2])}.items():
        root = shared_dir(spark, name)
        for load in loads:
            stored = load_collections(spark, table(spark, "catalog_snapshots", load), root)
        assert sorted(map(str, stored.collect())) == expected, name


def test_events_are_logged_once(spark):
    schema = "run_id string, " + ", ".join(f"{k} string" for k in K) + ", operation_type string, event_time timestamp, event string, subject string"
    events = [("r1", *KEY.values(), "repave", at(s), "started", "") for s in (30, 20, 10)]
    path = shared_dir(spark, "events")
    log_events(spark, spark.createDataFrame(events[:2], schema), path)
    assert log_events(spark, spark.createDataFrame(events, schema), path).count() == 3
