from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from stormledger.operators.reshape import create_literal_df
from stormledger.session import (
    BROADCAST_BYTES,
    CHECKPOINT_DIR,
    HOT_KEY_ROWS,
    SINGLE_TASK_BYTES,
    build_session,
)
from stormledger.sources.warehouse import Warehouse
from tests.awkward import write_dirty_tables
from tests.invented import FEATURE_ROWS, write_tables

# Force small test inputs through the large-table code paths, with multiple partitions.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "0",
    SINGLE_TASK_BYTES: "0",
    HOT_KEY_ROWS: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes tables, given as lists of dicts, to a new data directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture(scope="session")
def features_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("features"), {"ml_features": FEATURE_ROWS}
    )


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request, spark) -> Iterator[None]:
    """Run a test against both the small-table and large-table code paths."""
    with configured(spark, LARGE_SCALE_CONF if request.param == "huge" else {}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_dirty_tables(tiny_dir, output_dir)
    return str(output_dir)
