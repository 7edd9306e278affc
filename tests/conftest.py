"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
from collections import Counter

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)
if REPO not in sys.path:
    sys.path.insert(0, REPO)


TABLES = ["subscriber_feed", "subscriber_silver", "account_dim", "device_dim", "plan_dim", "sales_fact"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from subscriber_lake.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        master="local[8]",
        app_name="subscriber_lake_tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir(spark) -> str:
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def _norm(v):
    import pandas as pd

    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return str(int(v)) if v.is_integer() else repr(round(v, 9))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        v = pd.Timestamp(v)
        if v == v.normalize():
            return str(v.date())
        return str(v)
    if isinstance(v, dt.date):
        return str(v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return str(list(v.tolist()))
    return str(v)


def canonical(pdf) -> Counter:
    """A multiset of rows with values normalised across Spark and DuckDB types."""
    return Counter(tuple(_norm(v) for v in row) for row in pdf.astype(object).itertuples(index=False))


def duckdb_result(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchdf()


def assert_same_rows(df, folder: str, sql: str) -> None:
    got = df.toPandas()
    exp = duckdb_result(folder, sql)
    assert list(got.columns) == list(exp.columns)
    g, e = canonical(got), canonical(exp)
    assert g == e, (list((g - e).items())[:3], list((e - g).items())[:3])
