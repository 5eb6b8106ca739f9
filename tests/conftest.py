import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import start_session, write_tables


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
