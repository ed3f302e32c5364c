import datetime
import math
import os
import tempfile

import duckdb
import pytest

from tablewright.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
RAW_TABLES = ("daily_sales", "web_orders", "customer_dim", "employees", "employee_profiles", "events",
              "json_feed", "lineitem")


@pytest.fixture(scope="session")
def spark():
    session = build_session("tablewright-tests", master="local[4]", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="tw-ckpt-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA_DIR, "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tw-test-")


def duck(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 4)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows):
    """Rows as a sorted list of normalised tuples, for order-insensitive comparison."""
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
