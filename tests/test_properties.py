"""Jobs against small sequential models, on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import KEY, at, table

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _failures(spark, clusters: list[str]):
    rows = [{**KEY, "cluster_name": c, "account": "fleet-prod", "workflow_id": "hc-1", "check_type": f"check_{i % 3}",
             "check_result": "fail", "check_output": "{}", "exec_time": at(60)} for i, c in enumerate(clusters)]
    schema = ("cluster_name string, deployment_env string, region string, account string, workflow_id string, "
              "check_type string, check_result string, check_output string, exec_time timestamp")
    return spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)


def pack(lines: list[str], header: str, limit: int) -> list[tuple[str, int]]:
    """Greedy packing, one line at a time."""
    chunks, open_text, n = [], "", 0
    for line in lines:
        if n == 0 or len(header) + len(open_text) + len(line) <= limit:
            open_text, n = open_text + line, n + 1
        else:
            chunks.append((header + open_text, n))
            open_text, n = line, 1
    if n:
        chunks.append((header + open_text, n))
    return chunks


def replay(statuses: list[str], max_retries: int) -> list[tuple[str, int]]:
    """The retry recurrence, one attempt at a time, cut after the first Failed."""
    out, count, previous = [], 0, None
    for s in statuses:
        count = count + 1 if previous == "Failure" else 0
        status = "Failed" if count > max_retries else s
        out.append((status, count))
        previous = s
        if status == "Failed":
            break
    return out


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 10000)),
                min_size=1, max_size=80, unique=True),
       st.integers(min_value=1, max_value=9))
def test_rank_within_equals_row_number(spark, rows, partitions):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from fleetlens.functions.ranking import rank_within

    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted(tuple(r) for r in rank_within(df, ["g"], ["v"], "r", partitions).collect())
    want = sorted(tuple(r) for r in df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("v")))
                  .collect())
    assert got == want
