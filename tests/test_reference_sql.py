"""Every job that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from conftest import data_root
from fleetlens import runs
from fleetlens.reference_sql import all_sql

STATEMENTS = all_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job = getattr(runs, f"run_{name}")
    problem = diff(job(spark, data_dir), duck(data_dir), STATEMENTS[name])
    assert problem is None, problem
