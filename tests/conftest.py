import os
from pathlib import Path
from unittest.mock import patch

import pytest

from recoup.filesystem import FileSystem
from recoup.session import session_builder
from tests.support import messy, sample, stops
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session that retries failed tasks, as a cluster would."""
    session = (
        session_builder("recoup-tests")
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Create a session that plans small inputs like large ones and rejects implicit cross joins.

    Automatic broadcast joins and partition coalescing are disabled. The time zone is far from UTC.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_releases():
    """Patch file creation so that ``stops.stopped_at_release`` can interrupt a job."""
    with patch.object(FileSystem, "create_text", stops.create_text_or_stop):
        yield


@pytest.fixture(scope="session")
def given_dir() -> str:
    """Return the path to a realistic dataset of about 150 accounts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory) -> str:
    """Write a four-account dataset whose reports can be verified by hand."""
    return write_tables(tmp_path_factory.mktemp("sample"), sample.tables())


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write a small dataset with many nulls, ties, duplicates and malformed cells."""
    return write_tables(tmp_path_factory.mktemp("messy"), messy.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output_dir(tmp_path) -> str:
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "out put")
