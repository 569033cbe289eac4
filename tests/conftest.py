import os

import pytest

from salesledger.session import local_session


def data_dir(sf: str) -> str:
    """Folder of the raw tables at scale ``sf`` (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    return local_session(8, shuffle_partitions=8)
