import os
import tempfile

import duckdb
import pytest

from stratum.session import build_session

RAW_TABLES = ["order_versions", "click_events", "customer_versions", "product_snapshots",
              "order_landing_lines", "ingestion_watermarks", "reader_access"]


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", app_name="stratum-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()


def duck_over(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            if isinstance(v, float):
                v = round(v, 6)
            if isinstance(v, list):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
