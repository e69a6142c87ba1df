import sys
from pathlib import Path

import pytest

from data_folder import data_dir

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from kavosh.session import build_session
    s = build_session("local[4]", app_name="kavosh-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def root():
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_root():
    return f"{data_dir()}/odd"
