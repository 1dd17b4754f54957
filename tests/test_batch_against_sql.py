"""Every batch report equals its DuckDB reference SQL, row for row."""

import pytest

from compare import diff, duckdb_over, duckdb_rows, spark_rows
from searchboard.plans import batch, batch_sql

PAIRS = sorted(
    (name[: -len("_SQL")].lower(), getattr(batch_sql, name))
    for name in dir(batch_sql)
    if name.endswith("_SQL")
)


def test_every_sql_has_a_report():
    missing = [name for name, _ in PAIRS if not hasattr(batch, name)]
    assert not missing


ARGUMENTS = {"top_topics_report": {"as_of": "2026-03-09"}}


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_folder):
    return duckdb_over(odd_folder)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_report_equals_sql(spark, sf001, duck, name, sql):
    got = spark_rows(getattr(batch, name)(spark, sf001, **ARGUMENTS.get(name, {})))
    want = duckdb_rows(duck, sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_report_equals_sql_on_odd_rows(spark, odd_folder, duck_odd, name, sql):
    got = spark_rows(getattr(batch, name)(spark, odd_folder, **ARGUMENTS.get(name, {})))
    want = duckdb_rows(duck_odd, sql)
    assert got == want, diff(got, want)
