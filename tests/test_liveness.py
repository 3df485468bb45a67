"""Heartbeats at and beyond the threshold, on hand-built polls."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fleetlens import runs
from fleetlens.operators.checks import node_liveness_check
from fleetlens.schemas import K


def test_liveness_threshold(spark, sf001):
    as_of = datetime(2026, 12, 1, 3, tzinfo=timezone.utc)
    polls = spark.read.parquet(f"{sf001}/node_status.parquet")
    one = polls.select(*K).first()
    beat = {2: 300.0, 10: 300.5, 9: 4000.0}
    age = F.create_map(*[F.lit(x) for n, s in beat.items() for x in (n, as_of - timedelta(seconds=s))])
    built = (polls.where((F.col("cluster_name") == one.cluster_name) & (F.col("observed_at") <= F.lit(as_of))).limit(1)
             .withColumn("node_id", F.explode(F.array(*[F.lit(n).cast("long") for n in beat])))
             .withColumn("updated_at", age[F.col("node_id").cast("int")]))
    clusters = built.select(*K).distinct().union(spark.createDataFrame([("gone", "prod", "us-west-2")], K))
    found = {r.cluster_name: (r.check_result, r.details) for r in node_liveness_check(clusters, built, as_of).collect()}
    assert found == {one.cluster_name: ("fail", ["9", "10"]), "gone": ("error", [])}
    assert runs.run_node_liveness_check(spark, sf001).count() == runs.run_cluster_catalog(spark, sf001).count()
