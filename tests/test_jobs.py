"""Every library job that has DuckDB SQL, compared with DuckDB over the
same tables, on the smallest data folder and on the folder of odd rows."""

import os

import pytest

from oracle import assert_same
from sluice.jobs import batches, comparisons, derivations, flows, lookups, replay, reports, rules, safety, sinks, streams

MODULES = [rules, derivations, reports, flows, sinks, streams, lookups, replay, safety, comparisons, batches]


def _jobs_with_sql():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(mod, job) and callable(getattr(mod, job)):
                    out.append(pytest.param(mod, job, id=f"{job}"))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("mod,job", _jobs_with_sql())
def test_job_matches_reference_sql(spark, folder, mod, job):
    df = getattr(mod, job)(spark, folder)
    assert_same(df, folder, getattr(mod, f"{job.upper()}_SQL"))


def test_every_listed_job_has_sql_or_a_law(spark):
    jobs = {p.values[1] for p in _jobs_with_sql()}
    assert {"error_list", "rules_table_validation", "multi_flow_batch", "batch_append_restart"} <= jobs
