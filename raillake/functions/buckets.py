"""Quantiles from cumulative histogram buckets."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def meets_percent_threshold(count: Column, total: Column, percent: int) -> Column:
    """Check whether ``count`` is at least ``percent`` of ``total``, without rounding error: 19 of 20 meets 95."""
    return 100 * count >= percent * total


def quantile_in_bucket(
    percent: int,
    total: Column,
    upper_bound: Column,
    count: Column,
    lower_bound: Column,
    lower_count: Column,
) -> Column:
    """Linearly interpolate a quantile within the first bucket that satisfies :func:`meets_percent_threshold`.

    ``lower_bound`` and ``lower_count`` describe the previous bucket, and are null for the first. An
    unbounded bucket cannot be interpolated, so its lower bound is returned.
    """
    start = F.zeroifnull(lower_bound)
    prev_count = F.zeroifnull(lower_count)
    estimate = start + F.try_divide(
        (upper_bound - start) * (percent / 100 * total - prev_count), count - prev_count
    )
    return F.when(upper_bound == math.inf, lower_bound).otherwise(estimate)
