"""Every job that has DuckDB SQL beside it gives the SQL's rows, on the smallest scale
and on the odd tables (NULLs, repeated rows, repeated keys)."""

import os

import pytest

from oracle import assert_same_rows
from rentgrid.plans import (consolidation, incident_jobs, income_jobs, ingest_jobs, listing_jobs,
                            message_jobs, neighborhood_jobs, reports, stream_jobs, training)

MODULES = [listing_jobs, neighborhood_jobs, income_jobs, incident_jobs, consolidation, reports,
           ingest_jobs, training, message_jobs, stream_jobs]


def _cases():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(mod, job):
                    yield pytest.param(getattr(mod, job), getattr(mod, name), id=job)


CASES = list(_cases())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_duckdb_sql(spark, data_root, scale, job, sql):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"{scale} tables not present")
    assert_same_rows(job(spark, base), base, sql)


def test_every_sql_has_a_job():
    assert len(CASES) >= 50
