"""Shared fixtures: one local session, the data folders, and DuckDB comparisons."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from orchard.session import build_session

TABLES = ["ratings", "movies", "genres", "subscribers", "shop_log",
          "basket_lines", "embeddings", "item_factors"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", shuffle_partitions=4, app_name="orchard-tests",
                            checkpoint_dir=tempfile.mkdtemp(prefix="orchard-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def run_sql(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(pdf, columns, digits: int = 9):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(df, sql: str, folder: str, digits: int = 9):
    got = df.toPandas()
    want = run_sql(sql, folder)
    assert list(got.columns) == list(want.columns)
    g, w = rows_of(got, list(got.columns), digits), rows_of(want, list(want.columns), digits)
    assert len(g) == len(w)
    assert g == w
