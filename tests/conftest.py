import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root(sf: str) -> str:
    """Folder of the test tables at one scale (``TEST_DATA_DIR``/sf...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("wayfarer-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the configured checkpoint folder; only a session without one gets a scratch folder.
    if not session.sparkContext.getCheckpointDir():
        folder = session.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()
