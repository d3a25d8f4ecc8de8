"""Daily refresh for a warehouse whose tables are registered in a catalog."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.text import quote_sql_string
from playtally.jobs.refresh import build_run_cards, refresh_delete_condition
from playtally.kpi_table import apply_delete
from playtally.periods import DEFAULT_RUN_TIME
from playtally.session import run_concurrently
from playtally.sources.tables import APP_DAILY_METRICS, CARD_SOURCES, Table
from playtally.sources.warehouse import Warehouse
from playtally.storage.catalog import NamedTable, select_from_files
from playtally.storage.scratch import output_folder, shared_folder

log = logging.getLogger(__name__)


def refresh_named_table(
    spark: SparkSession,
    schema: str,
    *,
    table: str,
    names: Mapping[str, str] | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the daily refresh on the catalog table `table`, reading sources from the catalog.

    Sources resolve to `<schema>.<source name>` unless overridden in `names`. The update is atomic:
    `table` always exposes exactly one commit, even after a failure. Returns the refreshed table.
    """
    sources = {source.name: f"{schema}.{source.name}" for source in CARD_SOURCES}
    if unknown_sources := set(names or ()) - set(sources):
        raise ValueError(
            f"the cards have no source called {', '.join(sorted(unknown_sources))}"
        )
    warehouse = Warehouse(
        spark, {**sources, **(names or {}), APP_DAILY_METRICS.name: table}
    )
    warehouse.check([*CARD_SOURCES, APP_DAILY_METRICS])
    if extra_cols := set(spark.table(table).columns) - set(APP_DAILY_METRICS.columns):
        raise ValueError(
            f"a refresh would lose the columns {', '.join(sorted(extra_cols))} of {table}"
        )

    target = NamedTable(spark, table)
    retained_df = apply_delete(
        refresh_delete_condition(run_time), warehouse.read(APP_DAILY_METRICS)
    )
    with shared_folder(spark).temporary_folder() as temp_dir:
        target.replace(
            retained_df.unionByName(
                build_run_cards(warehouse, run_time, temp_dir)
            ).hint("rebalance")
        )
    log.info("committed the run of %s to %s", run_time, table)
    return spark.table(table)


def catalog_kpi_publish(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    schema: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Register a file-based warehouse in the catalog and run the daily refresh against it.

    Tables missing from `schema` are registered as views over their files. The schema name is
    generated if omitted. Its location is `target`, where the versions of
    `<schema>.app_daily_metrics` are written.
    """
    warehouse = Warehouse(spark, source)
    schema = schema or f"playtally_{uuid4().hex}"
    location = quote_sql_string(output_folder(spark, target).uri)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")

    def register_view(table: Table) -> None:
        # Validate the files first, since an invalid file would go undetected behind a view.
        warehouse.read(table)
        query = select_from_files(warehouse.path(table))
        spark.sql(f"CREATE VIEW IF NOT EXISTS {schema}.{table.name} AS {query}")

    list(run_concurrently(spark, register_view, [*CARD_SOURCES, APP_DAILY_METRICS]))
    table = f"{schema}.{APP_DAILY_METRICS.name}"
    return refresh_named_table(spark, schema, table=table, run_time=run_time)
