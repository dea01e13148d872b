from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from siltworks.operators import blocks, skew
from siltworks.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log",
            # Use a zone with daylight saving time: results must not depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["whole timelines", "whole days", "split days"])
def any_block_size(request, monkeypatch) -> None:
    """Run a test with defaults, with forced hot-key isolation, and with day splitting as well."""
    if request.param != "whole timelines":
        monkeypatch.setattr(skew, "ROWS_TO_ISOLATE", 1)
        monkeypatch.setattr(skew, "PARTS_PER_PARTITION", 100)
    if request.param == "split days":
        monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 1)


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")
