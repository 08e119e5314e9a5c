import pytest

from tests.support import create_session


@pytest.fixture(scope="package")
def spark(spark):
    return create_session(spark, {"spark.sql.shuffle.partitions": "3"})
