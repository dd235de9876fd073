import os
from pathlib import Path

import pytest
from haulcast.runtime import start_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    # Use a session time zone far from UTC so that time-zone-dependent jobs fail their tests.
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest supplied dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def rough_tables():
    return made_up.make_dirty_tables()


@pytest.fixture(scope="session")
def rough_dir(rough_tables, tmp_path_factory):
    """Write synthetic tables with every type of data quality issue and skewed keys covering a third of the rows."""
    return made_up.write_tables(tmp_path_factory.mktemp("rough"), **rough_tables)
