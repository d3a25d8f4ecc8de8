"""Helpers for building small test warehouses and querying any warehouse with DuckDB."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from playtally.periods import DayRange
from playtally.sources.tables import APP_DAILY_METRICS, CARD_SOURCES, Table

Row = Mapping[str, Any]

ALL_TABLES = (*CARD_SOURCES, APP_DAILY_METRICS)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
_DEFAULT_LOADED_AT = {"loaded_at": datetime(2024, 1, 1)}
_CALENDAR = [{"thedate": day} for day in DayRange(date(2024, 1, 1), date(2024, 6, 30))]


def arrow_table(table: Table, rows: Sequence[Row]) -> pa.Table:
    """Build an Arrow table with the declared schema. Omitted columns are null, except `loaded_at`."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist([{**_DEFAULT_LOADED_AT, **row} for row in rows], schema)


def write_warehouse(warehouse_dir: Path, **rows: Sequence[Row]) -> str:
    """Write all tables. Omitted tables are empty, except `dim_date` (January to June 2024)."""
    warehouse_dir.mkdir(parents=True, exist_ok=True)
    rows.setdefault("dim_date", _CALENDAR)
    for table in ALL_TABLES:
        data = arrow_table(table, rows.pop(table.name, []))
        pq.write_table(data, warehouse_dir / f"{table.name}.parquet")
    assert not rows, f"unknown tables: {list(rows)}"
    return str(warehouse_dir)


def split_into_files(
    warehouse_path: str, table_name: str, parts: Sequence[pa.Table]
) -> None:
    """Replace a table file written by `write_warehouse` with a directory of one file per part."""
    table_path = Path(warehouse_path, f"{table_name}.parquet")
    table_path.unlink()
    table_path.mkdir()
    for index, part in enumerate(parts):
        pq.write_table(part, table_path / f"part {index}.parquet")


def read_table(warehouse_path: str, table_name: str) -> pa.Table:
    """Read a warehouse table as an Arrow table."""
    return pq.read_table(f"{warehouse_path}/{table_name}.parquet")


def run_sql(warehouse_path: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with the warehouse tables registered as views."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(warehouse_path, f"{table.name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()
