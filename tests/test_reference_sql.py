"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from panelworks.plans import audit, clusters, history, index, outputs, snapshot
from panelworks.plans.sql import reference_sql
from tests.compare import same_rows

TABLES = ("areas", "indicators", "observations", "api_responses", "landed_lines")
MODULES = (outputs, audit, index, snapshot, clusters, history)


def query_function(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


def duckdb_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    expected = duckdb_rows(folder, reference_sql()[name])
    got = query_function(name)(spark, folder).collect()
    problem = same_rows([tuple(r) for r in got], expected)
    assert problem is None, f"{name} at {scale}: {problem}"
