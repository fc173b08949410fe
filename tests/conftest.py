from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from layerload.model import WAREHOUSE_TABLES
from layerload.session import build_session
from layerload.sources.extracts import ExtractArea
from layerload.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.helpers import settings, write_parquet

hypothesis_settings.register_profile(
    "spark",
    deadline=None,
    max_examples=4,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    derby_java_options = (
        f"-Duser.timezone=UTC -Dderby.stream.error.file={base_dir}/derby.log"
    )
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Allow extra stage retries, since the recovery tests repeatedly simulate losing the only executor.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC {derby_java_options}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name, spec in awkward_tables.SPECS.items():
        write_parquet(folder / f"{name}.parquet", [], spec)
    return str(folder)


@pytest.fixture
def bare_warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(bare_warehouse) -> Warehouse:
    bare_warehouse.provision(WAREHOUSE_TABLES)
    return bare_warehouse


@pytest.fixture
def extracts(spark, tmp_path) -> ExtractArea:
    return ExtractArea(spark, str(tmp_path / "extracts"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that small test tables use the same join strategies as large ones."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
