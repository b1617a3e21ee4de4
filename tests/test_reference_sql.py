"""Every job that has reference SQL must return the same rows as DuckDB running it.

The SQL constants live beside each job (``<JOB>_SQL`` next to function
``<job>``); both run over the same stored tables.  The odd tables carry nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import tablecraft.plans
from stored_tables import data_root
from sql_oracle import assert_matches_sql


def _cases():
    out = []
    for info in pkgutil.iter_modules(tablecraft.plans.__path__):
        mod = importlib.import_module(f"tablecraft.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


CASES = _cases()


def test_many_jobs_have_reference_sql():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_reference_sql(spark, job, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, base), sql, base)
