from __future__ import annotations

import os
from pathlib import Path

import pytest

from classiflora.session import (
    BROADCAST_BYTES,
    TASK_BYTES,
    build_session,
    changed_settings,
)
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            # Use a zone far from UTC and with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder of sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(data_root, tmp_path_factory) -> str:
    return write_edge_case_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture
def large_data_plans(spark):
    """Lower the size thresholds so that small inputs use the query plans meant for large ones."""
    conf_overrides = {
        BROADCAST_BYTES: "0",
        TASK_BYTES: "16000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with changed_settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["broadcast", "partitioned"])
def either_plan(request):
    """Run a test once with broadcast plans and once with partitioned plans."""
    if request.param == "partitioned":
        request.getfixturevalue("large_data_plans")
