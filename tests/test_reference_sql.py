"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from courtline.plans import queries as q
from compare import mismatch

TABLES = ("player_box", "team_box", "schedules", "player_core", "landing_files")
SQL = q.reference_sql()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, folder, duck, name):
    df = getattr(q, name)(spark, folder)
    cur = duck.execute(SQL[name])
    assert [d[0] for d in cur.description] == df.columns
    problem = mismatch(df.collect(), cur.fetchall())
    assert problem is None, f"{name}: {problem}"
