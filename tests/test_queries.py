"""Every job with an expected-rows SQL statement next to it returns exactly those rows.

A job ``name`` in a module is paired with the module's ``NAME_SQL`` constant.
Each pair runs over the small tables and over the odd copy with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from expected_sql import assert_same_rows
from tidemark.operators.strategies import DuplicateBatchKey
from tidemark.plans import catalog, change_tracking, event_metrics, export_load, incremental_jobs, model_jobs, upkeep_jobs
from tidemark.streaming import jobs as streaming_jobs

MODULES = [model_jobs, incremental_jobs, event_metrics, export_load, catalog, change_tracking, upkeep_jobs, streaming_jobs]


def paired_jobs():
    pairs = []
    for module in MODULES:
        for name in dir(module):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            fn = getattr(module, name)
            if callable(fn) and isinstance(sql, str) and fn.__module__ == module.__name__:
                pairs.append(pytest.param(fn, sql, id=name))
    return pairs


# On the odd copy, a merge whose matching key repeats in the batch must refuse to run.
REFUSED_ON_ODD = {"merge_upsert": DuplicateBatchKey, "partitioned_incremental_merge": DuplicateBatchKey}


def test_every_sql_has_a_job():
    assert len(paired_jobs()) >= 50


@pytest.mark.parametrize("job,sql", paired_jobs())
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", paired_jobs())
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    refused = REFUSED_ON_ODD.get(job.__name__)
    if refused:
        with pytest.raises(refused):
            job(spark, odd)
        return
    assert_same_rows(job(spark, odd), odd, sql)
