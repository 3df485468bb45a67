"""Trends, recency, incidents, the stored metric history and the access review,
each against rows worked out by hand. All clusters, users and samples here are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import AS_OF, KEY, UTC, at, catalog, job, table
from fleetlens.operators.access import access_review
from fleetlens.operators.checks import backup_recency_check
from fleetlens.operators.incidents import health_incidents
from fleetlens.operators.trends import capacity_review, changefeed_lag_trend, disk_full_forecast, maintenance_impact
from fleetlens.plans.metric_history import load_samples, stored_history, window_summaries
from fleetlens.schemas import K
from fleetlens.session import shared_dir
from fleetlens.sources import clean_metric_samples


def behind(seconds_ago: float, lag: int | None) -> dict:
    """When a feed was seen, and its high-water mark ``lag`` seconds before that."""
    seen = at(seconds_ago)
    mark = None if lag is None else Decimal(int(seen.timestamp()) - lag) * 1_000_000_000
    return {"observed_at": seen, "high_water_timestamp": mark}


def sample(seconds_ago: float, value: float | None, metric: str = "disk_used_ratio", node_id: int = 1, delay: float = 5) -> dict:
    return {**KEY, "node_id": node_id, "metric": metric, "ts": at(seconds_ago), "value": value,
            "received_at": at(seconds_ago - delay)}


def test_feed_falls_behind_across_both_histories(spark):
    history = table(spark, "changefeed_history", [
        {**KEY, "job_id": 1, "status": "running", **behind(20_000, 10)},
        {**KEY, "job_id": 1, "status": "running", **behind(19_000, 100)},
        {**KEY, "job_id": 1, "status": "paused", **behind(19_000, None)}])
    jobs = table(spark, "job_status", [
        job(1, **behind(3000, 200)), job(1, **behind(2000, 1800)), job(1, **behind(1000, None)),
        job(1, **behind(900, 1900)), job(1, **behind(2500, 9000), poll_goal="pause"), job(1, **behind(-1, 5000)),
        job(2, job_type="BACKUP", **behind(10, 5))])
    rows = changefeed_lag_trend(jobs, history).orderBy("observed_at").collect()
    assert [(r.latency, r.growing_snapshots, r.falling_behind) for r in rows] == [
        (-10, 0, False), (-100, 1, False), (-200, 2, True), (-1800, 3, False), (None, 0, False), (-1900, 0, False)]


def test_ended_feeds_do_not_fall_behind(spark):
    jobs = table(spark, "job_status", [job(i, status=status, **behind(90 - lag, lag)) for i, status in
                                       enumerate(("paused", "failed", "canceled", "succeeded")) for lag in (10, 20, 30)])
    found = changefeed_lag_trend(jobs, table(spark, "changefeed_history", [])).where("falling_behind").collect()
    assert [(r.job_id, r.latency) for r in found] == [(0, -30)]


@pytest.mark.parametrize("age, collected, expected", [
    (25 * 3600, {}, ("pass", ["4"])), (25 * 3600 + 1, {}, ("fail", ["4"])), (None, {}, ("fail", [])),
    (60, {"collection_error": "timeout"}, ("error", []))])
def test_backup_recency(spark, age, collected, expected):
    jobs = [job(9, job_type="BACKUP", status="failed", finished=at(5)), job(8, job_type="RESTORE", status="succeeded", finished=at(5))]
    if age is not None:
        jobs += [job(i, job_type="BACKUP", status="succeeded", finished=at(age)) for i in (7, 4)]
    clusters = spark.createDataFrame([tuple(KEY.values()), ("beta", "prod", "us-west-2")], K)
    found = backup_recency_check(clusters, table(spark, "job_status", jobs), table(spark, "catalog_snapshots", [catalog(**collected)]))
    assert {r.cluster_name: (r.check_result, r.details) for r in found.collect()} == {"alpha": expected, "beta": ("error", [])}


def test_disk_forecast(spark):
    rows = [sample(3600 * h, 0.7 - 0.05 * h) for h in (0, 1, 2, 3)] + [sample(3600 * 3 + 1, 0.0), sample(60, 0.9, "cpu_normalized")]
    rows += [sample(60 * m, 0.5, node_id=2) for m in range(5)] + [sample(60, 0.85, node_id=3), sample(60, 0.2, node_id=4)]
    rows += [sample(60, None, node_id=5)]
    found = {r.node_id: (r.used_now, r.growth_per_hour, r.hours_left)
             for r in disk_full_forecast(table(spark, "metric_samples", rows)).collect()}
    assert found.pop(1) == pytest.approx((0.7, 0.05, 2.0))
    assert found == {2: (0.5, 0.0, None), 3: (0.85, None, 0.0), 4: (0.2, None, None)}


def test_maintenance_impact_counts_half_open_periods(spark):
    start = 7200
    run = {**KEY, "run_id": "r1", "operation_type": "repave", "status": "running", "created_at": at(start)}
    runs = table(spark, "maintenance_runs", [
        run, {**run, "status": "succeeded", "updated_at": at(start - 4000)}, {**run, "run_id": "r2", "created_at": at(100)},
        {**run, "run_id": "r3", "created_at": at(-50)}])
    cpu = [(start + 1801, 1.0), (start + 1800, 0.25), (start + 1, 0.75), (start, 0.5), (start - 3999, 0.25), (start - 4000, 1.0), (50, 0.5)]
    samples = table(spark, "metric_samples", [sample(s, v, "cpu_normalized") for s, v in cpu])
    jobs = table(spark, "job_status", [job(1, **behind(start + 5, 40)), job(2, **behind(start + 5, 70)), job(1, **behind(start - 5, 90)),
                                       job(2, **behind(start - 5, 900), status="paused"), job(3, **behind(start - 6, None))])
    found = {r.run_id: tuple(r)[4:] for r in maintenance_impact(runs, samples, jobs).orderBy("run_id").collect()}
    assert found["r1"][3].timestamp() == at(start - 4000).timestamp()
    assert {k: (v[1], *v[4:]) for k, v in found.items()} == {
        "r1": ("succeeded", 0.5, 0.375, -70, -90), "r2": ("running", None, 0.5, None, None), "r3": ("running", 0.5, None, None, None)}


def test_metric_history_is_the_same_however_it_is_loaded(spark):
    draw = random.Random(3)
    rows = [sample(draw.randrange(3000), draw.choice([None, 0.25, 0.5, 0.75]), node_id=draw.choice([1, 2]), delay=draw.choice([5, 400, 2000]))
            for _ in range(400)]
    feed = table(spark, "metric_samples", rows)
    whole, parts = shared_dir(spark, "history"), shared_dir(spark, "history")
    load_samples(spark, feed, whole)
    for early in (True, False, False, True):
        load_samples(spark, feed.filter((F.col("received_at") < F.lit(at(700))) == F.lit(early)), parts)
    expected = sorted(map(tuple, stored_history(spark, whole).collect()))
    assert sorted(map(tuple, stored_history(spark, parts).collect())) == expected

    latest: dict = {}
    for r in rows:
        if r["value"] is not None:
            key = (r["node_id"], r["ts"])
            latest[key] = max(latest.get(key, (r["received_at"], -1.0)), (r["received_at"], r["value"]))
    windows: dict = {}
    for (node_id, ts), (received, value) in latest.items():
        start = int(ts.timestamp()) // 300 * 300
        windows.setdefault((node_id, start), []).append((value, received.timestamp() > start + 900))
    by_hand = sorted((n, len(v), min(x for x, _ in v), max(x for x, _ in v), statistics.fmean(x for x, _ in v), sum(late for _, late in v))
                     for (n, _), v in windows.items())
    assert sorted((r[3], *r[6:]) for r in expected) == by_hand
    assert spark.read.parquet(f"{whole}/quarantine").count() == sum(r["value"] is None for r in rows)


def test_incidents_open_and_close(spark):
    def log(check: str, *results: str | None) -> list[tuple]:
        return [(*KEY.values(), "fleet-prod", f"w{i}", check, dt.datetime(2026, 12, 1, i, tzinfo=UTC), r) for i, r in enumerate(results)]

    rows = log("a", "pass", "fail", None, "fail", "pass", "pass", "fail") + log("b", "fail", "error", "skipped") + log("c", "pass", "Fail")
    names = [*K, "account", "workflow_id", "check_type", "exec_time", "check_result"]
    found = health_incidents(spark.createDataFrame(rows, names), "w6").orderBy("check_type", "opened_in").collect()
    hours = [(r.check_type, r.opened_in, r.fail_count, r.state) for r in found]
    assert hours == [("a", "w1", 2, "closed"), ("a", "w6", 1, "new"), ("b", "w0", 1, "open")]
    assert found[0].closed_at - found[0].last_failed_at == dt.timedelta(hours=1)


def test_access_review_findings(spark):
    def capture(i: int, source: str, key: str, text: str | None) -> dict:
        return {"capture_id": str(i), "source": source, "object_key": key, "deployment_env": "prod", "region": "us-west-2",
                "captured_at": AS_OF, "stdout": text}

    texts = table(spark, "text_captures", [
        capture(1, "user_manifest", "alpha", "app:db:one\nreadonly:db:two\napp:db:three\napp:db:four\nApp:db: five "),
        capture(2, "user_request", "alpha_db_six", "app:db:other:six"), capture(3, "user_manifest", "beta", None)])
    users = [("alpha", "fleet-prod", role, base, path) for role, base, path in [
        ("one", "db", None), ("two", "db", None), ("three", "old", None), ("five", "db", None), ("six", "db", None), ("seven", "db", None)]]
    users += [("alpha", "guest", "eight", "db", None), ("beta", "fleet-prod", "nine", "db", None)]
    registry = table(spark, "user_registry", [
        {**KEY, "cluster_name": c, "account": a, "role_name": r, "database_name": d, "certificate_path": p} for c, a, r, d, p in users])
    assert {r.role_name: r.finding for r in access_review(texts, registry).collect()} == {
        "one": "ok", "two": "no_certificate", "three": "other_database", "four": "missing", "five": "unclear", "six": "unclear",
        "seven": "unrequested", "eight": "unclear", "nine": "unclear"}


def steps(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_samples_holds_no_table_of_them_in_memory(spark):
    rows = [sample(60, 0.25), sample(60, 0.5), sample(60, 0.75, delay=4), sample(50, None), sample(60, 0.125, node_id=2)]
    clean, _ = clean_metric_samples(table(spark, "metric_samples", rows))
    assert "Aggregate" not in steps(clean) and steps(clean).count("Exchange") == 1
    assert sorted((r.node_id, r.value) for r in clean.collect()) == [(1, 0.5), (2, 0.125)]


def test_window_summaries_shuffle_samples_once(spark):
    assert steps(window_summaries(table(spark, "metric_samples", [sample(60, 0.25)]))).count("Exchange") == 1


def test_capacity_review_shuffles_samples_once(spark):
    # then the loads of windows, then those of clusters
    assert steps(capacity_review(table(spark, "metric_samples", [sample(60, 0.25)]))).count("Exchange") == 3
