import os
from pathlib import Path

import pytest

from quotemill.session import MAX_GROUP_ROWS, build_session
from quotemill.sources import scratch
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks once to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Listing local directories on the driver is faster than launching a Spark job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A fractional UTC offset with DST exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def scratch_scope():
    with scratch.scope():
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def split_groups(spark):
    """Force skew handling by treating groups as too large for one task, as on a large cluster."""
    with settings(spark, {MAX_GROUP_ROWS: "1", "spark.sql.shuffle.partitions": "40"}):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def either_group_size(request):
    """Run a test once with the default settings and once with `split_groups`."""
    if request.param == "split groups":
        request.getfixturevalue("split_groups")
