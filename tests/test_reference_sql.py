"""Every job with a reference SQL file must return what the SQL returns (DuckDB)."""

import importlib
import os
from pathlib import Path

import pytest

from salescope.plans.common import SQL_DIR, reference_sql
from tests.helpers import assert_frames_match, duck

MODULES = ["reporting", "forecast", "quality", "cleaning", "faults", "segmentation", "regression", "streams", "mart"]


def _jobs():
    found = {}
    for m in MODULES:
        mod = importlib.import_module(f"salescope.plans.{m}")
        for sql in Path(SQL_DIR).glob("*.sql"):
            fn = getattr(mod, sql.stem, None)
            if callable(fn):
                found[sql.stem] = fn
    return found


JOBS = _jobs()


def test_every_sql_file_has_a_job():
    names = {p.stem for p in Path(SQL_DIR).glob("*.sql")}
    assert names == set(JOBS), names ^ set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    expected = duck(data_dir).execute(reference_sql(name)).df()
    assert_frames_match(JOBS[name](spark, data_dir), expected)
