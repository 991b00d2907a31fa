import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from notecast.session import build_session  # noqa: E402

TABLES = ["release_notes", "note_pages", "page_manifest", "product_catalog", "model_forecasts"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", "notecast-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def canon_value(v):
    import datetime
    import math
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(canon_value(x) for x in v)
    return v


def canon_rows(rows):
    return sorted((tuple(canon_value(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    expected = canon_rows(res.fetchall())
    got = canon_rows([tuple(r) for r in df.collect()])
    assert len(got) == len(expected)
    assert got == expected
