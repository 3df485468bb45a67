"""Document readers: manifest files, metric envelopes and the generic point-in-time view."""

from __future__ import annotations

import json
import os
import tempfile

from builders import KEY, at, job, table
from fleetlens.sources import job_snapshot_as_of, read_manifest_objects, scan_metric_envelopes, snapshot_as_of
from fleetlens.sources import user_request_rejects, user_requests


def test_manifest_files_parse_like_captured_manifests(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up manifest contents for the test.
    with open(os.path.join(folder, "alpha.txt"), "w") as f:
        f.write("readonly:orders:reporter\r\n\napp:orders:svc\nREADONLY:x:y\nmode:a\n")
    objects = read_manifest_objects(spark, folder, "user_manifest", "prod", "us-west-2")
    got = sorted((r.cluster_name, r.user_type, r.role_name, r.line_no) for r in user_requests(objects).collect())
    assert got == [("alpha", "app", "svc", 3), ("alpha", "readonly", "reporter", 1)]
    reasons = sorted((r.line_no, r.reason) for r in user_request_rejects(objects).collect())
    assert reasons == [(4, "unknown_type"), (5, "format")]


def test_metric_envelopes_split_values_and_errors(spark):
    ok = {"status": "success", "data": {"result": [
        {"metric": {"cluster": "alpha_prod"}, "value": [1796094000, "0.75"]},
        {"metric": {"cluster": "beta_prod"}, "value": [1796094000, "NaN?"]}]}}
    bad = {"status": "error", "error": "query timed out"}
    docs = spark.createDataFrame([("q1", json.dumps(ok)), ("q2", json.dumps(bad)), ("q3", "not json")],
                                 "query_id string, body string")
    series, errors = scan_metric_envelopes(docs)
    assert sorted((r.labels["cluster"], r.value) for r in series.collect()) == \
        [("alpha_prod", 0.75), ("beta_prod", None)]
    assert sorted((r.query_id, r.error) for r in errors.collect()) == \
        [("q2", "query timed out"), ("q3", "unparsable response")]


def test_generic_snapshot_agrees_with_the_job_view(spark):
    rows = [job(1, observed_at=at(300), status="running"), job(1, observed_at=at(100), status="paused"),
            job(2, observed_at=at(50), status="failed"), job(2, observed_at=at(-50), status="running")]
    history = table(spark, "job_status", rows)
    generic = snapshot_as_of(history, list(KEY) + ["job_id"], "observed_at", at(0))
    assert sorted((r.job_id, r.status) for r in generic.collect()) == [(1, "paused"), (2, "failed")]
    view = job_snapshot_as_of(history, at(0))
    assert sorted(tuple(r) for r in generic.collect()) == sorted(tuple(r) for r in view.collect())
