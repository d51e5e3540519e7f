"""Every job that has reference SQL returns the same bag of rows as that SQL.

A job ``name`` in a plans module has reference SQL when the module defines
``NAME_SQL``; both run over the same stored tables (DuckDB reads the Parquet
files directly) and are compared as bags, order ignored.
"""

from __future__ import annotations

import inspect
import os

import pytest

from compare import assert_same_bag
from tables import data_root, duck
from strata.plans import (calendar, dimensions, history, ingest, publish, quality, reports,
                          schedule)
from strata.streaming import jobs as streaming

MODULES = [calendar, dimensions, history, ingest, publish, quality, reports, schedule, streaming]


def _jobs_with_sql():
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__:
                continue
            sql = getattr(module, f"{name.upper()}_SQL", None)
            params = list(inspect.signature(fn).parameters)
            if isinstance(sql, str) and params[:2] == ["spark", "data_dir"]:
                found.append(pytest.param(fn, sql, id=name))
    return found


JOBS = _jobs_with_sql()


def test_reference_sql_is_found():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = os.path.join(data_root(), scale)
    assert_same_bag(job(spark, folder), duck(folder), sql)
