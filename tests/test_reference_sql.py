"""The jobs against reference SQL run by DuckDB over the same Parquet tables."""

import decimal
import os
from collections import Counter

import duckdb
import pytest

from starmart import jobs
from starmart.plans.reference_sql import available, reference_sql


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf_dir}/{f}')")
    return con


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf_dir, duck, name):
    df = getattr(jobs, name)(spark, sf_dir)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = duck.execute(reference_sql(name))
    want = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert df.columns == [d[0] for d in rel.description]
    assert got == want
