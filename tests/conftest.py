import os

import pytest

from fleetlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", 8, app="fleetlens-tests")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
