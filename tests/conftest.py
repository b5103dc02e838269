import os
import tempfile

import pytest

from folio.session import build_session


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    out = tempfile.mkdtemp(prefix="folio-test-")
    session = build_session("local[8]", "folio-tests", 8, **{
        "folio.output.dir": out,
        "spark.sql.warehouse.dir": os.path.join(out, "warehouse"),
        "spark.driver.memory": "8g",
    })
    yield session
    session.stop()
