"""Each report with an expected-result SQL file returns what DuckDB computes from that SQL."""

import duckdb
import pytest

from conftest import TABLES, normalise
from editlake import jobs
from editlake.oracles import oracle_queries

SQL = oracle_queries()
# Rows tied on every sort key may fill the last places in any order.
TIED_AT_CUT = {"vandalism_risk": ["risk_score", "byte_delta"], "vandalism_risk_brief": ["risk_score", "byte_delta"]}


def connect(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return connect(sf001)


def test_every_sql_file_names_a_job():
    assert SQL, "no expected-result SQL found"
    for name in SQL:
        assert hasattr(jobs, name), name


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(name, spark, duck, sf001):
    check(name, spark, duck, sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql_on_odd_rows(name, spark, odd_dir):
    check(name, spark, connect(odd_dir), odd_dir)


def check(name, spark, duck, folder):
    got = getattr(jobs, name)(spark, folder).toPandas()
    expected = duck.execute(SQL[name]).df()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    if name in TIED_AT_CUT:
        keys = TIED_AT_CUT[name]
        assert normalise(got[keys]) == normalise(expected[keys])
        return
    assert normalise(got) == normalise(expected)
