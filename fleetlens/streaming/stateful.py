"""Stateful streams: pause/resume outcomes per request and hydration per cluster.

Both use ``applyInPandasWithState`` with event-time timeouts. Rows reach
the state function unordered, so a decision is only taken for the part of
event time the watermark has passed: everything before the watermark has
arrived, so that part is final. Each key emits once and then keeps a small
tombstone, so late or replayed rows cannot emit it again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.schemas import K
from fleetlens.operators.changefeeds import TRANSITION_TIMEOUT_S
from fleetlens.operators.repave import DEFAULT_TIMEOUT_MINUTES, POLL_SECONDS, QUIET_SNAPSHOT_RATE

# The state functions run in Python workers; pickling this module by value
# lets them run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WATERMARK = "10 minutes"
_US = 1000000
_MINUTE_US = 60 * _US
# How long a decided key is remembered after its decision window, in microseconds.
_TOMBSTONE_US = 24 * 3600 * _US

# --- pause / resume requests ------------------------------------------------------

TRANSITION_OUT = ("workflow_id string, cluster_name string, deployment_env string, region string, "
                  "job_id bigint, goal string, outcome string, elapsed_s double")
_TRANSITION_STATE = "t0 long, best_obs long, best_status string, done boolean"


def _wake(state: GroupState, due_us: int) -> None:
    """Time out at ``due_us``, or as soon as possible when event time is past it."""
    state.setTimeoutTimestamp(max(due_us // 1000, state.getCurrentWatermarkMs() + 1))


def _deciding(goal: str, status: str) -> bool:
    if goal == "pause":
        return status not in ("running", "pause-requested")
    if goal == "resume":
        return status in ("running", "failed", "canceled")
    return False


def _transition_step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    workflow_id, cluster_name, deployment_env, region, job_id, goal = key
    if state.exists:
        t0, best_obs, best_status, done = state.get
    else:
        t0, best_obs, best_status, done = None, None, None, False
    if not state.hasTimedOut:
        for pdf in pdfs:
            if done or pdf.empty:
                continue
            if t0 is None:
                t0 = int(pdf["t0_us"].iloc[0])
            window = pdf[(pdf["obs_us"] >= t0) & (pdf["obs_us"] <= t0 + TRANSITION_TIMEOUT_S * _US)]
            for obs, status in sorted(zip(window["obs_us"].tolist(), window["status"].tolist())):
                if _deciding(goal, status) and (best_obs is None or (obs, status) < (best_obs, best_status)):
                    best_obs, best_status = int(obs), status
    if done or t0 is None:
        if done and state.hasTimedOut:
            state.remove()
        return
    watermark_us = state.getCurrentWatermarkMs() * 1000
    outcome = None
    if best_obs is not None and best_obs <= watermark_us:
        outcome, elapsed = best_status, (best_obs - t0) / _US
    elif best_obs is None and watermark_us > t0 + TRANSITION_TIMEOUT_S * _US:
        outcome, elapsed = "timeout", float(TRANSITION_TIMEOUT_S)
    if outcome is None:
        state.update((t0, best_obs, best_status, False))
        due = best_obs if best_obs is not None else t0 + TRANSITION_TIMEOUT_S * _US + 1
        _wake(state, due)
        return
    state.update((t0, best_obs, best_status, True))
    _wake(state, t0 + TRANSITION_TIMEOUT_S * _US + _TOMBSTONE_US)
    yield pd.DataFrame([{"workflow_id": workflow_id, "cluster_name": cluster_name,
                         "deployment_env": deployment_env, "region": region, "job_id": job_id,
                         "goal": goal, "outcome": outcome, "elapsed_s": float(elapsed)}])


def stream_job_transitions(job_status: DataFrame, maintenance_runs: DataFrame) -> DataFrame:
    """Outcome of each pause or resume request, emitted once per (workflow, job, goal).

    Ordinary snapshots advance event time too. Filters on other columns than
    the event time would be applied before the watermark, so the request
    columns are tied to it first.
    """
    t0 = (maintenance_runs.groupBy("run_id").agg(F.min("created_at").alias("t0"))
          .select(F.col("run_id").alias("workflow_id"), F.unix_micros("t0").alias("t0_us")))
    tied = {c: F.when(F.col("observed_at").isNotNull(), F.col(c)) for c in ("workflow_id", "poll_goal")}
    polls = (job_status.withWatermark("observed_at", WATERMARK).withColumns(tied)
             .filter(F.col("poll_goal").isNotNull())
             .dropDuplicatesWithinWatermark(["workflow_id", *K, "job_id", "poll_goal", "observed_at", "status"])
             .join(t0, on="workflow_id")
             .select("workflow_id", *K, "job_id", F.col("poll_goal").alias("goal"), "observed_at", "status",
                     F.unix_micros("observed_at").alias("obs_us"), "t0_us"))
    return (polls.groupBy("workflow_id", *K, "job_id", "goal")
            .applyInPandasWithState(_transition_step, TRANSITION_OUT, _TRANSITION_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))


# --- hydration ------------------------------------------------------------------

HYDRATION_OUT = ("cluster_name string, deployment_env string, region string, outcome string, "
                 "poll_minute timestamp, pending array<bigint>")
_HYDRATION_STATE = ("buf_node array<bigint>, buf_obs array<bigint>, buf_counter array<double>, "
                    "last_node array<bigint>, last_counter array<double>, first_minute long, "
                    "prev_quiet boolean, last_minute long, last_pending array<bigint>, new_ids array<bigint>, done boolean")


def _hydration_step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    cluster_name, deployment_env, region = key
    if state.exists:
        (buf_node, buf_obs, buf_counter, last_node, last_counter, first_minute, prev_quiet,
         last_minute, last_pending, new_ids, done) = state.get
        buf = list(zip(buf_node or [], buf_obs or [], buf_counter or []))
        last = dict(zip(last_node or [], last_counter or []))
    else:
        buf, last, first_minute, prev_quiet, last_minute, last_pending, new_ids, done = [], {}, None, None, None, None, [], False
    if not state.hasTimedOut:
        for pdf in pdfs:
            if pdf.empty:
                continue
            new_ids = sorted(int(x) for x in pdf["new_ids"].iloc[0])
            if not done:
                buf.extend(zip(pdf["node_id"].astype("int64").tolist(), pdf["obs_us"].astype("int64").tolist(),
                               pdf["counter"].astype("float64").tolist()))
    if done:
        if state.hasTimedOut:
            state.remove()
        return
    watermark_us = state.getCurrentWatermarkMs() * 1000
    buf.sort(key=lambda r: (r[1], r[0]))
    outcome = None
    while buf and outcome is None:
        minute = buf[0][1] // _MINUTE_US * _MINUTE_US
        if minute + _MINUTE_US > watermark_us:
            break
        if first_minute is None:
            first_minute = minute
        rows = [r for r in buf if r[1] // _MINUTE_US * _MINUTE_US == minute]
        buf = buf[len(rows):]
        if minute >= first_minute + DEFAULT_TIMEOUT_MINUTES * _MINUTE_US:
            outcome = "timeout"
            break
        quiet_nodes = set()
        for node, _obs, counter in rows:
            if node not in new_ids:  # its polls only count as minutes
                continue
            increase = counter - last.get(node, 0.0)
            last[node] = counter
            if increase / POLL_SECONDS < QUIET_SNAPSHOT_RATE:
                quiet_nodes.add(node)
        pending = [n for n in new_ids if n not in quiet_nodes]
        all_quiet = not pending
        if all_quiet and prev_quiet:
            outcome, last_minute, last_pending = "done", minute, []
            break
        prev_quiet, last_minute, last_pending = all_quiet, minute, pending
    if outcome is None and first_minute is not None:
        deadline = first_minute + DEFAULT_TIMEOUT_MINUTES * _MINUTE_US
        if watermark_us >= deadline and (not buf or buf[0][1] >= deadline):
            outcome = "timeout"
    if outcome is None:
        state.update(([b[0] for b in buf], [b[1] for b in buf], [b[2] for b in buf], list(last.keys()),
                      list(last.values()), first_minute, prev_quiet, last_minute, last_pending, new_ids, False))
        next_due = [buf[0][1] // _MINUTE_US * _MINUTE_US + _MINUTE_US] if buf else []
        if first_minute is not None:
            next_due.append(first_minute + DEFAULT_TIMEOUT_MINUTES * _MINUTE_US)
        if next_due:
            _wake(state, min(next_due))
        return
    state.update(([], [], [], [], [], first_minute, prev_quiet, last_minute, [], [], True))
    _wake(state, first_minute + DEFAULT_TIMEOUT_MINUTES * _MINUTE_US + _TOMBSTONE_US)
    yield pd.DataFrame([{"cluster_name": cluster_name, "deployment_env": deployment_env, "region": region,
                         "outcome": outcome,
                         "poll_minute": pd.Timestamp(last_minute, unit="us", tz="UTC") if last_minute is not None
                         else None,
                         "pending": sorted(last_pending or [])}])


def stream_hydration(node_status: DataFrame, new_nodes: DataFrame) -> DataFrame:
    """Each cluster's hydration outcome, emitted once, from the node status stream.

    ``new_nodes`` is the static ``K, node_id`` list of new nodes. The state
    per cluster holds each node's last counter, whether the previous minute
    was quiet, and the rows of minutes the watermark has not closed yet.
    """
    sets = new_nodes.groupBy(*K).agg(F.array_sort(F.collect_set("node_id")).alias("new_ids"))
    counter = F.aggregate(F.transform("stores", lambda s: F.coalesce(
        F.try_element_at(s["metrics"], F.lit("range.snapshots.applied-initial")), F.lit(0.0))),
        F.lit(0.0), lambda acc, x: acc + x)
    rows = (node_status.withWatermark("observed_at", WATERMARK)
            .dropDuplicatesWithinWatermark([*K, "node_id", "observed_at"])
            .join(sets, on=K)
            .select(*K, "node_id", "observed_at", F.unix_micros("observed_at").alias("obs_us"),
                    F.when(F.array_contains("new_ids", F.col("node_id")), counter).otherwise(0.0).alias("counter"), "new_ids"))
    return (rows.groupBy(*K)
            .applyInPandasWithState(_hydration_step, HYDRATION_OUT, _HYDRATION_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))
