from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playtally.periods import DayRange
from playtally.sources.schemas import SchemaMismatchError
from playtally.sources.tables import BLOCKLIST, PAYMENTS
from playtally.sources.warehouse import Warehouse
from tests.support.comparing import sorted_rows
from tests.support.plans import get_physical_plan
from tests.support.warehouses import arrow_table, write_warehouse


@pytest.mark.parametrize("read", [Warehouse.read, Warehouse.stream])
def test_schema_error_reports_missing_columns_and_type_mismatches(
    spark, tmp_path, read
):
    invalid_table = pa.table({"hold_back_id": [1], "loaded_at": [datetime(2024, 1, 1)]})
    pq.write_table(invalid_table, tmp_path / "blocklist.parquet")
    with pytest.raises(
        SchemaMismatchError, match="hold_back_id is bigint.*reason is missing"
    ):
        read(Warehouse(spark, str(tmp_path)), BLOCKLIST)


def test_read_drops_undeclared_columns(spark, tmp_path):
    extra_column_table = arrow_table(BLOCKLIST, [{}]).add_column(0, "note", [["new"]])
    pq.write_table(extra_column_table, tmp_path / "blocklist.parquet")
    assert Warehouse(spark, str(tmp_path)).read(BLOCKLIST).columns == list(
        BLOCKLIST.columns
    )


def test_as_of_includes_rows_loaded_exactly_at_cutoff(spark, tmp_path):
    cutoff = datetime(2024, 4, 1, 9)
    entries = [
        {"hold_back_id": "on time", "loaded_at": cutoff},
        {"hold_back_id": "late", "loaded_at": cutoff.replace(microsecond=1)},
    ]
    warehouse = Warehouse(spark, write_warehouse(tmp_path, blocklist=entries))
    assert sorted_rows(
        warehouse.as_of(cutoff).read(BLOCKLIST).select("hold_back_id")
    ) == [("on time",)]
    assert warehouse.read(BLOCKLIST).count() == 2


def test_date_filter_prunes_partitions(spark, tmp_path):
    rows = [{"payment_id": day, "event_day": date(2024, 4, day)} for day in (1, 2, 3)]
    pq.write_to_dataset(
        arrow_table(PAYMENTS, rows), tmp_path / "payments.parquet", ["event_day"]
    )
    day_range = DayRange.ending(date(2024, 4, 2), 1)
    payments_df = (
        Warehouse(spark, str(tmp_path)).dated(PAYMENTS, day_range).select("payment_id")
    )
    assert "PartitionFilters: [isnotnull(event_day" in get_physical_plan(payments_df)
    assert sorted_rows(payments_df) == [(2,)]
