import os
import tempfile

import pytest

from tillstar.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tillstar-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck_factory():
    import duckdb

    def make(source_dir):
        con = duckdb.connect()
        for name in ("pos_transactions", "customer_data", "products_data", "product_updates"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
        return con
    return make


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="tillstar-run-")
