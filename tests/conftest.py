"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("rides", "ride_lines", "monthly_lines", "totals_lines", "documents")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    folder = tempfile.mkdtemp(prefix="tripgrid-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tripgrid-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", folder)
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(folder + "/rdd")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(df, con, sql: str) -> None:
    cur = con.execute(sql)
    exp_cols = [d[0] for d in cur.description]
    expected = bag(cur.fetchall())
    assert df.columns == exp_cols
    got = bag(df.collect())
    assert got == expected, (list((expected - got).items())[:5], list((got - expected).items())[:5])
