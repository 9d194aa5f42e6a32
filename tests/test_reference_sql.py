"""Every job with reference SQL returns exactly what the SQL returns in DuckDB."""

from __future__ import annotations

import pytest

from genehood.plans import jobs
from genehood.plans import sql as reference
from tests.compare import diff, duck_connection, duck_rows, spark_rows

NAMES = reference.names()


def test_every_reference_has_a_job():
    assert all(callable(getattr(jobs, n, None)) for n in NAMES)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def _check(spark, tables_dir, name):
    con = duck_connection(tables_dir)
    cols, want = duck_rows(con, reference.reference_sql(name))
    df = getattr(jobs, name)(spark, tables_dir)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == want, diff(got, want)
