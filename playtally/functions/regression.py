"""Weighted least squares aggregates for fitting one line per group in a single pass."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class LinearFit(NamedTuple):
    """Aggregate expressions for the coefficients of y = intercept + slope * x."""

    intercept: Column
    slope: Column


def fit_weighted_line(x: Column, y: Column, weight: Column) -> LinearFit:
    """Fit a line by weighted least squares. Spark's `regr_slope` does not support weights."""

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = F.try_divide(
        mean(x * y) - mean(x) * mean(y), mean(x * x) - mean(x) * mean(x)
    )
    return LinearFit(mean(y) - slope * mean(x), slope)
