import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from adshelf.session import build_session
from tests.support import LARGE_TABLE_SETTINGS, create_session

# Each example runs a Spark job, so use a few large examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_table_spark(spark: SparkSession) -> SparkSession:
    """Return a session that plans queries on small test tables as if the tables were large."""
    return create_session(spark, LARGE_TABLE_SETTINGS)


@pytest.fixture
def base(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
