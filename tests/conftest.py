import os
import tempfile

import pytest

from starcheck.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        cores=4, shuffle_partitions=8, app="starcheck-tests", checkpoint_dir=tempfile.mkdtemp(prefix="starcheck-ckpt-")
    )
    yield session


@pytest.fixture()
def work_dir(tmp_path):
    return str(tmp_path / "work")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
