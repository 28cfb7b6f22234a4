from __future__ import annotations

import pytest

from loanloom.session import build_session
from loanloom.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.support import MULTI_PARTITION_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def spread(spark):
    """Yield the Spark session configured to plan small inputs as if they were large."""
    with settings(spark, MULTI_PARTITION_CONF):
        yield spark


@pytest.fixture
def warehouse(spark):
    return Warehouse.trial(spark)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(data_dir)
    return str(data_dir)
