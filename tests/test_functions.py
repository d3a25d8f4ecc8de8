from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playtally.functions.dates import (
    hour_start,
    micros_between,
    time_bucket,
    timestamp_ntz_literal,
)
from playtally.functions.ids import truncate_id
from playtally.functions.masks import (
    day_mask,
    lowest_set_bit,
    highest_set_bit,
    shift_mask,
)
from playtally.functions.money import parse_amount, safe_divide
from playtally.functions.regression import fit_weighted_line
from playtally.periods import DayRange


@pytest.fixture
def evaluate(frame):
    def evaluate_expression(expression, data_type, values):
        df = frame(f"x {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_parse_amount_accepts_only_plain_decimals(evaluate):
    valid = ["4.99", "-0.5", "007", "999999999999.99"]
    # Synthetic examples of malformed amounts.
    malformed = [
        None,
        "",
        "4,99",
        "+1",
        " 1",
        "1\n",
        "1.",
        ".5",
        "0.999",
        "1e2",
        "٤",
        "1" * 13,
    ]
    amounts = evaluate(parse_amount(F.col("x")), "string", valid + malformed)
    assert amounts == [*map(Decimal, valid), *[None] * len(malformed)]


def test_truncate_id_counts_characters_not_bytes(evaluate):
    ids = [None, "", "é" * 80, "a" * 81, "😀" * 81]
    assert evaluate(truncate_id("x"), "string", ids) == [
        None,
        "",
        "é" * 80,
        "a" * 80,
        "😀" * 80,
    ]


def test_safe_divide_returns_null_unless_denominator_is_positive(evaluate):
    assert evaluate(safe_divide(F.lit(1), "x"), "int", [4, 0, -1, None]) == [
        0.25,
        None,
        None,
        None,
    ]


def test_timestamps_in_dst_gap_are_not_shifted(evaluate):
    dst_gap_times = [datetime(2024, 3, 10, 2, 30)]
    elapsed_micros = micros_between(
        timestamp_ntz_literal(datetime(2024, 3, 10, 1)), F.col("x")
    )
    assert evaluate(hour_start("x"), "timestamp_ntz", dst_gap_times) == [
        datetime(2024, 3, 10, 2)
    ]
    assert evaluate(elapsed_micros, "timestamp_ntz", dst_gap_times) == [90 * 60 * 10**6]


def test_time_buckets_have_equal_width_across_epoch(evaluate):
    timestamps = [
        datetime(1970, 1, 1) + timedelta(minutes=m) for m in (-31, -30, -1, 0, 29, 30)
    ]
    buckets = evaluate(
        time_bucket(F.col("x"), timedelta(minutes=30)), "timestamp_ntz", timestamps
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1, 2, 2, 3]


def test_mask_positions_include_sign_bit(evaluate):
    masks = [1, 0b10100, -(2**63), -1]
    assert evaluate(lowest_set_bit(F.col("x")), "bigint", masks) == [0, 2, 63, 0]
    assert evaluate(highest_set_bit(F.col("x")), "bigint", masks) == [0, 4, 63, 63]


def test_shift_mask_discards_bits_instead_of_wrapping(evaluate):
    shifted = evaluate(
        shift_mask(F.expr("6L"), F.col("x")), "int", [0, 2, -2, 64, -64, 65]
    )
    assert shifted == [6, 24, 1, 0, 0, 0]


def test_day_mask_ignores_out_of_range_dates_and_rejects_ranges_over_64_days(evaluate):
    days = DayRange(date(2024, 1, 2), date(2024, 1, 4))
    event_days = [
        None,
        date(2024, 1, 1),
        date(2024, 1, 2),
        date(2024, 1, 4),
        date(2024, 1, 4),
    ]
    assert evaluate(day_mask(F.col("x"), days), "date", event_days) == [0b101]
    with pytest.raises(ValueError, match="64 days"):
        day_mask(F.col("x"), days.reaching_back(62))


def test_weighted_fit_matches_regression_on_repeated_points(frame):
    points = frame("x int, y int, w int", [(0, 1, 1), (1, 5, 3), (3, 4, 2)])
    repeated_points = points.withColumn("copy", F.expr("explode(sequence(1, w))"))
    expected = repeated_points.agg(
        F.regr_intercept("y", "x"), F.regr_slope("y", "x")
    ).first()
    coefficients = points.agg(
        *fit_weighted_line(F.col("x"), F.col("y"), F.col("w"))
    ).first()
    assert tuple(coefficients) == pytest.approx(tuple(expected))
