import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_root() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from sheetwright.session import build_session, ensure_checkpoint_dir
    session = build_session("local[4]", app_name="sheetwright-tests", shuffle_partitions=4)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def scratch():
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
