"""Streams over small folders of hand-built rows equal their batch twins, across a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

from builders import KEY, at, job, node, table
from fleetlens.operators import changefeeds as cf
from fleetlens.schemas import JOB_STATUS, METRIC_SAMPLES, NODE_STATUS
from fleetlens.streaming.monitors import read_stream, start_to_parquet, stream_connection_drain, stream_sustained_cpu
from fleetlens.streaming.stateful import stream_job_transitions

LATER = dt.datetime(2026, 12, 1, 5, 0, tzinfo=dt.timezone.utc)


def _run(spark, base, schema, files, build):
    """Write each batch of rows as its own file; run, and restart after each file."""
    for i, rows in enumerate(files):
        table(spark, {JOB_STATUS: "job_status", NODE_STATUS: "node_status"}[schema], rows) \
            .coalesce(1).write.mode("append").parquet(f"{base}/src/part={i}")
        q = start_to_parquet(build(read_stream(spark, f"{base}/src/*", schema)), f"{base}/out", f"{base}/ck")
        q.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def test_job_transitions_stream_equals_batch(spark):
    runs = table(spark, "maintenance_runs", [
        {**KEY, "run_id": "wf-1", "account": "a", "operation_type": "pause_changefeeds", "operator_name": "o",
         "status": "running", "created_at": at(1000)}])
    t0 = 1000
    polls = [
        job(1, observed_at=at(t0 - 4), status="pause-requested", poll_goal="pause", workflow_id="wf-1"),
        job(1, observed_at=at(t0 - 10), status="paused", poll_goal="pause", workflow_id="wf-1"),
        job(2, observed_at=at(t0 - 2), status="running", poll_goal="pause", workflow_id="wf-1"),
        job(3, observed_at=at(t0 - 30), status="canceled", poll_goal="resume", workflow_id="wf-1"),
        job(3, observed_at=at(t0 - 20), status="running", poll_goal="resume", workflow_id="wf-1"),
    ]
    # The second file repeats a row and holds the earlier deciding poll of job 3, out of order.
    second = [polls[0], job(3, observed_at=at(t0 - 6), status="failed", poll_goal="resume", workflow_id="wf-1")]
    closing = [job(99, observed_at=LATER, poll_goal="pause", workflow_id="none")]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = _run(spark, base, JOB_STATUS, [polls[:3], polls[3:] + second, closing],
               lambda s: stream_job_transitions(s, runs))
    batch = cf.job_transitions(table(spark, "job_status", polls + second), runs)
    assert sorted(tuple(r) for r in out.select(*batch.columns).collect()) == \
        sorted(tuple(r) for r in batch.collect())
    assert {r.job_id: r.outcome for r in batch.collect()} == {1: "paused", 2: "timeout", 3: "failed"}


def test_connection_drain_stream_counts_missing_nodes_as_pending(spark):
    old = spark.createDataFrame([(*KEY.values(), 1), (*KEY.values(), 2)],
                                "cluster_name string, deployment_env string, region string, node_id bigint")
    rows = [node(1, observed_at=at(600), sql_conns=3), node(2, observed_at=at(600), sql_conns=0),
            node(1, observed_at=at(540), sql_conns=1), node(2, observed_at=at(540), sql_conns=1),
            node(1, observed_at=at(480), sql_conns=0), node(5, observed_at=at(480), sql_conns=0)]
    closing = [node(1, observed_at=LATER, cluster_name="other")]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = _run(spark, base, NODE_STATUS, [rows[:3], rows[3:], closing], lambda s: stream_connection_drain(s, old))
    got = sorted((r.minute.replace(tzinfo=None), r.drained, r.pending_count) for r in out.collect())

    def minute(seconds_before):
        return at(seconds_before).replace(tzinfo=None, second=0)
    assert got == [(minute(600), False, 1), (minute(540), True, 0), (minute(480), False, 1)]


def test_cpu_stream_keeps_one_state_for_each_bucket_and_block(spark):
    def sample(seconds: float, value: float, metric: str = "cpu_normalized", node_id: int = 1) -> dict:
        return {**KEY, "node_id": node_id, "metric": metric, "ts": at(seconds), "value": value, "received_at": at(seconds - 5)}

    rows = [sample(595 + i / 10, 0.75, node_id=i) for i in range(40)] + [sample(595, 0.5, "disk_used_ratio", i) for i in range(40)]
    rows += [sample(575, 0.25), sample(575, 0.25), sample(574, 0.75)]  # the repeat counts once
    closing = {**sample(0, 0.0, "disk_used_ratio"), "ts": LATER, "received_at": LATER}
    base, held = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    for i, part in enumerate([rows, rows[-2:], [closing]]):
        table(spark, "metric_samples", part).coalesce(1).write.parquet(f"{base}/src/part={i}")
        q = start_to_parquet(stream_sustained_cpu(read_stream(spark, f"{base}/src/*", METRIC_SAMPLES)), f"{base}/out", f"{base}/ck")
        q.awaitTermination()
        held += [sum(state.numRowsTotal for state in p.stateOperators) for p in q.recentProgress]
    found = {r.window_end.timestamp() - at(600).timestamp(): (r.min_avg_cpu, r.exceeded) for r in spark.read.parquet(f"{base}/out").collect()}
    assert found == {10.0 * i: (0.75, True) if i < 3 else (0.5, False) for i in range(1, 33)}
    assert max(held) <= 6
