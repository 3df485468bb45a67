"""Jobs over the status and metric histories read them no more often than needed."""

from __future__ import annotations

import pytest

from fleetlens import runs


@pytest.mark.parametrize("job, column, reads", [
    (runs.run_hydration_progress, "observed_at", 1),
    (runs.run_connection_drain, "observed_at", 1),
    (runs.run_decommission_batches, "observed_at", 2),
    (runs.run_cpu_throttle_decision, "metric", 2),
])
def test_reads_of_the_large_table(spark, sf001, job, column, reads):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    relations = [line for line in plan.splitlines() if "Relation [" in line and f"{column}#" in line]
    assert len(relations) == reads, plan
