import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from txrisk.session import build_session, configured
from txrisk.settings import MIN_SLICE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # The inputs are tiny, so the optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("txrisk tests", "local[*]", config)
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample data.")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Sample data with enough rows for assertions on proportions, estimates and accuracy."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def larger_awkward_dir(tmp_path_factory) -> str:
    """Edge-case data with enough rows for model training."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("larger-awkward"), awkward.generate_tables(size=12)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory in which all tables except the model tables are empty."""
    tables = {
        name: rows if name.startswith("model_") else []
        for name, rows in awkward.generate_tables().items()
    }
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Treat keys with a few dozen rows as hot keys, so that small inputs exercise the skew-handling code paths."""
    with configured(spark, {MIN_SLICE_ROWS.key: 4}):
        yield
