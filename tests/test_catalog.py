from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from playtally.cli import main
from playtally.jobs.catalog_refresh import catalog_kpi_publish
from playtally.jobs.sql import DAILY_KPI_REFRESH_SQL
from playtally.storage.catalog import NamedTable
from tests.support.comparing import assert_matches_sql, sorted_rows


def run_table_refresh(schema, table, *options):
    arguments = ["--schema", schema, "--table", table, "--run-time", "2024-05-01 09:00"]
    return main(["refresh_named_table", *arguments, *options])


@pytest.fixture(scope="module")
def schema(spark, odd_source):
    name = f"games_{uuid4().hex}"
    published_df = catalog_kpi_publish(spark, odd_source, schema=name)
    assert_matches_sql(published_df, odd_source, DAILY_KPI_REFRESH_SQL)
    return name


@pytest.fixture
def table(spark, odd_source):
    """Create a managed table with the pre-refresh KPI rows and return its name."""
    name = f"default.kpi_{uuid4().hex}"
    spark.read.parquet(f"{odd_source}/app_daily_metrics.parquet").write.saveAsTable(
        name
    )
    return name


def test_refresh_is_idempotent_and_visible_to_new_sql_session(
    spark, odd_source, schema
):
    assert run_table_refresh(schema, f"{schema}.app_daily_metrics") == 0
    result_df = spark.newSession().sql(f"SELECT * FROM {schema}.app_daily_metrics")
    assert_matches_sql(result_df, odd_source, DAILY_KPI_REFRESH_SQL)


def test_supports_source_and_target_tables_in_other_schemas(
    spark, odd_source, schema, table
):
    spark.table(f"{schema}.payments").write.saveAsTable(
        f"{table}_paid", partitionBy="event_day"
    )
    assert run_table_refresh(schema, table, "--names", f"payments={table}_paid") == 0
    assert_matches_sql(
        spark.sql(f"SELECT * FROM {table}"), odd_source, DAILY_KPI_REFRESH_SQL
    )


def test_missing_table_or_column_leaves_target_unchanged(
    spark, odd_source, schema, table
):
    spark.table(f"{schema}.blocklist").drop("reason").write.saveAsTable(
        f"{table}_short"
    )
    for override in (
        "payments=default.absent",
        f"blocklist={table}_short",
        "paymants=default.paid",
    ):
        assert run_table_refresh(schema, table, "--names", override) == 1
    assert_matches_sql(spark.table(table), odd_source, "FROM app_daily_metrics")


@pytest.mark.parametrize("kind", ["VIEW {}", "TABLE {} USING parquet"])
def test_new_rows_are_not_visible_until_commit(spark, monkeypatch, kind):
    name = f"default.numbers_{uuid4().hex}"
    visible_rows = []
    original_write = DataFrameWriter.parquet
    spark.sql(f"CREATE {kind.format(name)} AS SELECT 1 AS n")

    def write_and_capture_rows(*args):
        original_write(*args)
        visible_rows.extend(sorted_rows(spark.newSession().table(name)))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_rows)
    for _ in range(2):
        NamedTable(spark, name).replace(spark.table(name).selectExpr("n + 1 AS n"))
    assert visible_rows + sorted_rows(spark.table(name)) == [(1,), (2,), (3,)]


def test_rejects_partitioned_target(spark, table):
    spark.table(table).limit(1).write.saveAsTable(
        f"{table}_split", partitionBy="app_name"
    )
    with pytest.raises(ValueError, match="unpartitioned"):
        NamedTable(spark, f"{table}_split")
