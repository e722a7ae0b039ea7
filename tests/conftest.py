import os

import pytest

from ledgerfold.session import build_session
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        os.cpu_count(),
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # AQE would coalesce tiny inputs into one partition, hiding bugs at partition boundaries.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Use a non-UTC zone, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
