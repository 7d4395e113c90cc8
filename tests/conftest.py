import os
import time
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_rows, write_tables
from wiredesk.session import (
    MAX_BROADCAST_ROWS,
    MIN_SLICE_ROWS,
    MAX_TASK_EDGES,
    build_session,
    overridden,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python passes timestamps as naive UTC datetimes, while Spark uses a time zone with a half-hour
    # offset and daylight saving, to expose any dependency on the session time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "wiredesk-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return str(
        write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1))
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return str(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_limits(spark):
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    with overridden(
        spark,
        {
            MAX_BROADCAST_ROWS.key: "2",
            MIN_SLICE_ROWS.key: "3",
            MAX_TASK_EDGES.key: "40",
        },
    ):
        yield
