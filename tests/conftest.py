from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pacelake.sources.tables import Tables
from tests.awkward_tables import EDGE_CASE_ROWS, write_tables
from tests.support import get_data_dir, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Map each test dataset name to its raw table directory."""
    return {
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_ROWS),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
        "sample": get_data_dir("sf0.01"),
        "large": get_data_dir("sf0.1"),
    }


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, folders: dict[str, str]) -> Tables:
    return Tables(spark, folders["awkward"])
