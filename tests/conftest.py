import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from gradewright.session import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_TASK_KEY,
    build_session,
    settings,
)
from gradewright.sources.scratch import SHARED_FOLDER_KEY
from tests import school


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # The suite runs thousands of tiny jobs, dominated by code compilation and memory allocation.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "1m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(SHARED_FOLDER_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def get_input_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_input_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_input_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return school.write_tables(
        tmp_path_factory.mktemp("awkward"), school.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def one_row_dir(tmp_path_factory) -> str:
    return school.write_tables(
        tmp_path_factory.mktemp("one_row"), school.make_single_row_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return school.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dir(request) -> str:
    """Return the data directory selected by an indirect parameter: small, medium, awkward, one_row or empty."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Force large-table code paths on small data: keys with a few dozen rows are hot and broadcasts are disabled."""
    large_scale_conf = {
        ROWS_PER_TASK_KEY: "40",
        BROADCAST_BYTES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_scale_conf):
        yield
