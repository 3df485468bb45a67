"""Versioned tables survive interrupted writes, and CSV exports can be read elsewhere."""

from __future__ import annotations

import csv
import glob
import time

from fleetlens.sinks.store import publish_version, read_published, upsert_version, write_csv


def test_a_version_without_a_commit_leaves_the_last_one_in_force(spark, tmp_path):
    root = str(tmp_path / "table")
    publish_version(spark, spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), root)
    # a job that stopped after writing its rows and before committing them
    spark.createDataFrame([("x", 9)], "k string, v int").write.parquet(f"{root}/versions/interrupted")
    merged = upsert_version(spark, spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int"), root, ["k"])
    assert sorted(map(tuple, merged.collect())) == [("a", 1), ("b", 2), ("c", 2)]
    assert read_published(spark, root).count() == 3


def test_quotes_in_a_csv_export_are_doubled(spark, tmp_path):
    rows = [("c1", '{"details": ["a, b", "say ""hi"""]}'), ("c2", "plain")]
    path = write_csv(spark.createDataFrame(rows, "name string, output string").coalesce(1), str(tmp_path / "out"))
    with open(glob.glob(f"{path}/part-*.csv")[0], newline="") as file:
        assert [tuple(r) for r in csv.reader(file)] == [("name", "output"), *rows]


def test_timers_are_never_set_before_the_watermark():
    from fleetlens.streaming.stateful import _wake

    class State:
        due = None

        def getCurrentWatermarkMs(self):
            return int(time.time() * 1000)

        def setTimeoutTimestamp(self, due):
            assert due > self.getCurrentWatermarkMs() - 1000
            self.due = due

    state = State()
    _wake(state, 5_000_000)
    assert state.due
