import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from rill.session import build_session

    ckpt = tempfile.mkdtemp(prefix="rill-tests-")
    spark = build_session("local[8]", "rill-tests", 8, {"spark.checkpoint.dir": ckpt,
                                                         "spark.sql.warehouse.dir": f"{ckpt}/warehouse"})
    spark.sparkContext.setCheckpointDir(ckpt)
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="rill-case-")
