"""Sums and ratios. Monetary amounts use decimals so that sums do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# An optional minus sign, 1 to 12 ASCII digits and at most two decimal places. Anchored with `\z`
# because `$` would accept a trailing newline.
_AMOUNT_PATTERN = r"\A-?[0-9]{1,12}(\.[0-9]{1,2})?\z"


def to_money(amount: Column | str) -> Column:
    """Cast `amount` to `MONEY_TYPE`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum `amount` as `MONEY_TYPE`, returning 0 for empty or all-null input."""
    return to_money(F.sum(amount))


def sum_counts(count: Column | str) -> Column:
    """Sum an integer column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))


def parse_amount(text: Column) -> Column:
    """Parse `text` as a monetary amount, returning null unless it is a plain decimal number.

    A cast alone would accept whitespace and exponents, and would round off a third decimal place.
    """
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY_TYPE))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    num, denom = (
        F.col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return F.when(denom > 0, num.cast("double") / denom.cast("double"))
