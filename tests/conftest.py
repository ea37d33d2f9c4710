import math
import os
import tempfile
import time
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from ledgerwatch.session import build_session

    spark = build_session(
        "local[4]",
        app_name="ledgerwatch-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"},
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwatch-tests-"))
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def canon(v):
    """A comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return canon(v.tolist())
    return v


def rows_of(spark_df):
    return Counter(tuple(canon(x) for x in r) for r in spark_df.collect())


def duck_rows(con, sql):
    return Counter(tuple(canon(x) for x in r) for r in con.execute(sql).fetchall())


def duck_connection(data_dir, names):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{os.path.join(data_dir, n)}.parquet')")
    return con


def assert_same(spark_df, con, sql):
    got, want = rows_of(spark_df), duck_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
