import os
from pathlib import Path

import pytest

from celltrail.folders import generate_unique_name
from celltrail.session import build_session
from celltrail.settings import Settings
from tests.awkward import generate_edge_case_feeds
from tests.support import write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log = tmp_path_factory.mktemp("logs") / "derby.log"
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            f"-Dderby.stream.error.file={derby_log}"
        ),
        # Disable compression so that a shuffle partition's size reflects its row count.
        "spark.shuffle.compress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a non-UTC zone to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.log.level": "OFF",
    }
    return build_session("tests", "local[*]", options)


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(tmp_path):
    """Return settings with a new warehouse and empty input feeds to populate with `write_feeds`."""
    return Settings(
        write_feeds(tmp_path / "feeds"),
        str(tmp_path / "warehouse"),
        generate_unique_name(),
    )
