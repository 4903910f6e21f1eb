import os

import pytest
from pyspark.sql import SparkSession

from changewake import settings
from changewake.session import get_session
from changewake.sources.schemas import SCHEMAS
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables
from tests.worked_example import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = get_session(os.cpu_count(), work_dir=str(tmp_path_factory.mktemp("work")))
    session.sparkContext.setLogLevel("OFF")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a non-UTC session whose low thresholds trigger large-scale code paths on small inputs.

    Hot keys are split, broadcast joins are disabled, and percentiles and connected components
    take multiple passes.
    """
    session = spark.newSession()
    overrides = {
        settings.BROADCAST_ROWS.key: "0",
        settings.MIN_CHUNK_ROWS.key: "3",
        settings.SORTED_VALUES.key: "4",
        settings.EDGES_PER_TASK.key: "60",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def _data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="session")
def worked_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)
