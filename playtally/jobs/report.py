"""The daily KPI report, delivered as one CSV file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import in_date_range
from playtally.periods import DEFAULT_RUN_TIME, WEEK_DAYS, DayRange, refresh_days
from playtally.plans.cards.build import build_cards, total_revenue
from playtally.sources.warehouse import Warehouse
from playtally.storage.files import Location
from playtally.storage.scratch import output_folder


def daily_kpi_report(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the run's cards, newest day first, to `<target>/daily_kpi_report_<run day>.csv`.

    Each row includes total revenue, plus bookings and daily active users from one week earlier.
    Prior-week values are computed from the sources because the KPI table does not retain history
    for some apps. Rerunning on the same day overwrites that day's file.
    """
    warehouse = Warehouse(spark, source)
    report = _build_report(warehouse, refresh_days(run_time))
    filename = f"daily_kpi_report_{run_time.date()}.csv"
    report_file = _write_csv(report, output_folder(spark, target), filename)
    return spark.read.csv(report_file.uri, schema=report.schema, header=True)


def _build_report(warehouse: Warehouse, days: DayRange) -> DataFrame:
    prior_week_window = (
        Window.partitionBy("app_name")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-WEEK_DAYS, -WEEK_DAYS)
    )
    enriched_cards = build_cards(warehouse, days.reaching_back(WEEK_DAYS)).withColumns(
        {
            "total_revenue": total_revenue(),
            "bookings_week_before": F.max("transactional_bookings").over(
                prior_week_window
            ),
            "dau_week_before": F.max("daily_active_users").over(prior_week_window),
        }
    )
    # An unpartitioned window is safe: at most three rows per card remain, regardless of input size.
    position = F.row_number().over(Window.orderBy(F.desc("event_day"), "app_name"))
    return enriched_cards.filter(in_date_range(F.col("event_day"), days)).select(
        position.alias("position"), "*"
    )


def _write_csv(report: DataFrame, folder: Location, filename: str) -> Location:
    """Write the CSV to a temporary path, then rename it so readers never see a partial report."""
    with folder.temporary_folder() as work_dir:
        staging_dir = work_dir / "report"
        report.coalesce(1).sortWithinPartitions("position").write.csv(
            staging_dir.uri, header=True
        )
        [part_file] = staging_dir.names("part-*.csv")
        (staging_dir / part_file).rename_over(folder / filename)
    return folder / filename
