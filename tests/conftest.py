"""Shared fixtures: a local Spark session, the test tables, and a DuckDB
runner whose results can be compared with Spark's row for row."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from subscriberlens.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="subscriberlens-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def run_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(x):
    """A comparable text form: integral floats as integers, floats to 9 digits,
    timestamps in UTC without zone, midnight timestamps as dates."""
    if x is None:
        return None
    if isinstance(x, bool):
        return str(x)
    if isinstance(x, float):
        if math.isnan(x):
            return None
        return str(int(x)) if x.is_integer() and abs(x) < 2 ** 53 else repr(round(x, 9))
    if hasattr(x, "as_integer_ratio") and not isinstance(x, int):
        return canon(float(x))
    if isinstance(x, datetime.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return x.date().isoformat() if x.time() == datetime.time(0) else x.isoformat()
    if isinstance(x, datetime.date):
        return x.isoformat()
    return str(x)


def bag(rows) -> list[tuple]:
    return sorted((tuple(canon(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, sql: str, folder: str) -> None:
    """Spark's rows equal DuckDB's as a bag, with the same column names."""
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck_rows = run_duckdb(sql, folder)
    assert df.columns == cols
    a, b = bag(spark_rows), bag(duck_rows)
    if a != b:
        only_spark = [r for r in a if r not in set(b)][:3]
        only_duck = [r for r in b if r not in set(a)][:3]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only Spark: {only_spark}; only DuckDB: {only_duck}")
