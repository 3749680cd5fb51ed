"""Shared fixtures: one local Spark session and helpers to compare results.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from restlake.session import build_session
    session = build_session("local[4]", "restlake-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="restlake-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def normalize_rows(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duckdb_rows(sql: str, data_dir: str, tables) -> list:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, sql: str, data_dir: str, tables):
    got = normalize_rows(spark_df.collect())
    want = normalize_rows(duckdb_rows(sql, data_dir, tables))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"got {g}\nwant {w}"


@pytest.fixture(scope="session")
def described(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/api_descriptions.parquet").collect()
    valid = []
    for r in rows:
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("name"), str) and isinstance(doc.get("version"), str):
            valid.append((r.fetched_at, r.path, doc))
    current = {}
    for fetched, path, doc in sorted(valid, key=lambda t: (t[0], t[1])):
        current[(doc["name"], doc["version"])] = doc
    return current
