import pytest

from salesledger.session import let_workers_import, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, shuffle_partitions=8)
    let_workers_import(session)
    return session
