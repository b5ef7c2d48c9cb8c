"""Every query with reference SQL returns the same rows as that SQL run in DuckDB (sf0.01).

Rows are compared as multisets; surrogate keys included, since rows sharing a
natural key are numbered in the order of their other columns in both engines.
"""

from __future__ import annotations

import duckdb
import pytest

from carteira.plans import reports
from carteira.plans.reference import REFERENCE_QUERIES, reference_sql
from carteira.sources.raw import ENTITIES

from .conftest import data_dir, same_rows


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    folder = data_dir("sf0.01")
    for e in ENTITIES:
        con.execute(f"CREATE VIEW {e} AS SELECT * FROM read_parquet('{folder}/{e}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference_sql(spark, duck, name):
    df = getattr(reports, name)(spark, data_dir("sf0.01"))
    actual = [tuple(r) for r in df.collect()]
    cur = duck.execute(reference_sql(name))
    expected = cur.fetchall()
    cols = [c[0] for c in cur.description]
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    if name.startswith("dim_"):
        keys = sorted(r[0] for r in actual)
        assert keys == list(range(1, len(actual) + 1))
    ok, why = same_rows(actual, expected)
    assert ok, why
