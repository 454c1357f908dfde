"""Shared fixtures for the Spark session and the input data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from quoteloom.operators.slices import MIN_SLICE_ROWS_SETTING
from quoteloom.runtime import SESSION_OPTIONS
from tests.rough_tables import write_dirty_tables

# Tasks on tiny tables finish too quickly to benefit from the optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # A zone with DST and a half-hour offset exposes any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("rough"))
    write_dirty_tables(folder)
    return folder


@pytest.fixture
def set_option(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session options for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def sliced(set_option) -> None:
    """Force tables to be split into 16 slices, regardless of their size."""
    set_option(MIN_SLICE_ROWS_SETTING, 1)
    set_option("spark.sql.shuffle.partitions", 16)


@pytest.fixture
def as_if_large(sliced, set_option) -> None:
    """Force every operator to use its code path for large inputs."""
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["sample", "rough"])
def data_dir(request) -> str:
    """Provide the sample tables with default settings, then dirty ones with large-input settings."""
    if request.param == "rough":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
