"""Each job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest

from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_root
from tillroll.plans import (
    approx,
    basics,
    incremental,
    quality,
    recommend,
    reports,
    rules,
    search,
    segments,
    stores,
    tasks,
)
from tillroll.streaming import jobs as streaming
from tillroll.plans.sql import reference_sql

MODULES = [
    basics,
    search,
    rules,
    reports,
    tasks,
    stores,
    quality,
    segments,
    approx,
    recommend,
    incremental,
    streaming,
]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql_on_dirty_tables(spark, name):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty tables")
    _check(spark, folder, name)


def _check(spark, folder, name):
    fn = job(name)
    params = inspect.signature(fn).parameters
    fresh = {key: tempfile.mkdtemp(prefix="tillroll-store-") for key in ("store", "target") if key in params}
    df = fn(spark, folder, **fresh)
    columns, expected = duckdb_rows(reference_sql()[name], folder)
    assert df.columns == columns
    actual = spark_rows(df)
    assert actual == expected, diff(expected, actual)
