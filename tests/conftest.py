"""Shared fixtures for the Spark session and test warehouses."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from playtally.session import build_session
from tests.support.odd_rows import make_edge_case_tables
from tests.support.warehouses import ARROW_TYPES, write_warehouse

pytest.register_assert_rewrite("tests.support.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "playtally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.codegen.cache.maxEntries": "500",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "1",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, Sequence[tuple]], DataFrame]:
    """Return a DataFrame factory taking a DDL schema, e.g. 'id string, day date', and tuples."""

    def create_df(ddl: str, rows: Sequence[tuple]) -> DataFrame:
        arrow_types = {
            name: ARROW_TYPES[dtype] for name, dtype in map(str.split, ddl.split(", "))
        }
        records = [dict(zip(arrow_types, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, pa.schema(arrow_types)), ddl
        )

    return create_df


@pytest.fixture(scope="session")
def typical_source() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture(params=["typical", "odd", "empty"])
def source(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the typical, edge-case and empty warehouses."""
    return request.getfixturevalue(f"{request.param}_source")
