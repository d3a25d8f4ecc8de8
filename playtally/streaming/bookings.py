"""Streaming bookings jobs over payments and game server events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.dates import date_of, time_bucket
from playtally.functions.ids import PLACEHOLDER_DEVICE_ID, PLAYER_KEYS
from playtally.functions.money import MONEY_TYPE
from playtally.functions.nulls import all_not_null
from playtally.operators.exclusion import mark_allowed
from playtally.operators.skew import grid_join
from playtally.operators.spines import cross_join_values
from playtally.operators.stacking import union_by_name
from playtally.sources.purchases import server_purchases
from playtally.sources.tables import APP_INSTALLS, BLOCKLIST, PAYMENTS, SERVER_EVENTS
from playtally.sources.warehouse import Warehouse
from playtally.storage.scratch import cached, output_folder
from playtally.storage.versioned import VersionedTable
from playtally.streaming.ledger import Ledger
from playtally.streaming.sinks import parquet_sink, run_sinks, totals_sink

# Attribution window: a payment matches an install if it is made less than this long after it.
MATCH_WINDOW = timedelta(days=7)
# Payments and installs join many-to-many per device, so use fewer rows per task.
_ROWS_PER_TASK = 5_000


def stream_bookings_once(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily bookings per app, counting each payment once even if it is redelivered.

    Payments are deduplicated by id, app, day and amount in `<target>/ledger`. Rows with a null in
    any of these columns go to `<target>/quarantine`.
    """
    output_dir = output_folder(spark, target)
    group_keys = ["app", "event_day"]
    dedup_keys = ["payment_id", *group_keys, "amount_paid"]
    ledger = Ledger(
        output_dir / "ledger",
        f"payment_id bigint, app string, event_day date, amount_paid {MONEY_TYPE}",
    )
    totals = VersionedTable(
        output_dir,
        f"app string, event_day date, payment_count bigint, refund_count bigint, bookings {MONEY_TYPE}",
    )

    def compute_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return (
            ledger.record(batch_df, batch_id)
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("payment_count"),
                F.count_if(F.col("amount_paid") < 0).alias("refund_count"),
                F.sum("amount_paid").alias("bookings"),
            )
        )

    payments = Warehouse(spark, source).stream(PAYMENTS, files_per_batch)
    is_valid = all_not_null(*dedup_keys)
    run_sinks(
        output_dir,
        every,
        totals=totals_sink(
            payments.filter(is_valid).select(*dedup_keys),
            totals,
            group_keys,
            compute_deltas,
        ),
        quarantine=parquet_sink(payments.filter(~is_valid), output_dir / "quarantine"),
    )
    return totals.read()


def stream_blocklist_bookings(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily game server bookings, with counts of booked, held and malformed purchases.

    The blocklist is reloaded for each micro-batch. New entries do not apply retroactively.
    """
    output_dir = output_folder(spark, target)
    totals = VersionedTable(
        output_dir,
        "event_day date, booked_rows bigint, held_rows bigint, malformed_rows bigint, "
        f"bookings {MONEY_TYPE}",
    )

    def compute_deltas(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        blocklist = Warehouse(spark, source).read(BLOCKLIST).select("hold_back_id")
        device_totals = batch_df.groupBy("event_day", "device_id").agg(
            F.count("amount").alias("well_formed"),
            F.count_if(F.isnull("amount")).alias("malformed_rows"),
            F.sum("amount").alias("amount"),
        )
        return mark_allowed(device_totals, "device_id", blocklist).selectExpr(
            "event_day",
            "if(allowed, well_formed, 0) AS booked_rows",
            "if(allowed, 0, well_formed) AS held_rows",
            "malformed_rows",
            "if(allowed, amount, 0) AS bookings",
        )

    events = Warehouse(spark, source).stream(SERVER_EVENTS, files_per_batch)
    purchases = server_purchases(events).filter(all_not_null("event_day"))
    sink = totals_sink(
        purchases.drop("event_id", "raw_amount"), totals, ["event_day"], compute_deltas
    )
    run_sinks(output_dir, every, totals=sink)
    return totals.read()


def stream_install_payments(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of payments made within seven days of an install on the same device.

    The table is written as Parquet to `<target>/matches`. Installs and payments are buffered in
    one ledger, so they can arrive in either order and arbitrarily late. Each micro-batch looks up
    only the seven days before and after its own event days.
    """
    warehouse = Warehouse(spark, source)
    output_dir = output_folder(spark, target)
    event_schema = (
        "app string, synthetic_id string, first_seen timestamp_ntz, payment_id bigint, "
        f"paid_at timestamp_ntz, amount_paid {MONEY_TYPE}, event_day date"
    )
    ledger = Ledger(output_dir / "ledger", event_schema)
    matches = Ledger(output_dir / "matches", f"{event_schema}, seconds_to_pay bigint")

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        day_offsets = range(-MATCH_WINDOW.days, MATCH_WINDOW.days + 1)
        lookup_df = cross_join_values(batch_df, "days", day_offsets).withColumn(
            "event_day", F.expr("event_day + days")
        )
        stored_df = ledger.candidates(lookup_df, PLAYER_KEYS)
        new_df = ledger.record(batch_df, batch_id)
        matched_df = union_by_name(
            [
                _join_installs_to_payments(new_df, union_by_name([stored_df, new_df])),
                _join_installs_to_payments(stored_df, new_df),
            ]
        )
        with cached(matched_df):
            matches.record(matched_df, batch_id)

    installs = warehouse.stream(APP_INSTALLS, files_per_batch).select(
        *PLAYER_KEYS, "first_seen"
    )
    payments = warehouse.stream(PAYMENTS, files_per_batch).filter("amount_paid > 0")
    events = (
        union_by_name(
            [
                installs,
                payments.select(*PLAYER_KEYS, "payment_id", "paid_at", "amount_paid"),
            ]
        )
        .withColumn("event_day", F.coalesce(date_of("first_seen"), date_of("paid_at")))
        .filter(
            all_not_null("app", "event_day")
            & ~F.col("synthetic_id").isin("", PLACEHOLDER_DEVICE_ID)
        )
    )
    run_sinks(output_dir, every, matches=events.writeStream.foreachBatch(match_batch))
    return matches.read().drop("event_day")


def _join_installs_to_payments(
    install_side: DataFrame, payment_side: DataFrame
) -> DataFrame:
    """Range join on window-sized time buckets, matching each install to its bucket and the next."""
    install_bucket = time_bucket(F.col("first_seen"), MATCH_WINDOW)
    installs = install_side.filter(all_not_null("first_seen")).select(
        *PLAYER_KEYS,
        "first_seen",
        F.explode(F.array(install_bucket, install_bucket + 1)).alias("slot"),
    )
    payments = (
        payment_side.filter(all_not_null("paid_at"))
        .drop("first_seen")
        .withColumn("slot", time_bucket(F.col("paid_at"), MATCH_WINDOW))
    )
    time_to_pay = F.col("paid_at") - F.col("first_seen")
    return (
        grid_join(payments, installs, [*PLAYER_KEYS, "slot"], _ROWS_PER_TASK)
        .filter((time_to_pay >= timedelta(0)) & (time_to_pay < MATCH_WINDOW))
        .withColumn("seconds_to_pay", time_to_pay.cast("bigint"))
        .drop("slot")
    )
