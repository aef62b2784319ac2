"""Probabilities, statistics and time buckets."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    date_from_unix_date,
    exp,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log,
    stddev_pop,
    timestamp_millis,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from botsift.settings import BOT_THRESHOLD

EPSILON = sys.float_info.epsilon
_NEGLIGIBLE_CORRELATION = 1e-9

# Epoch milliseconds of the first and last timestamps in the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))


def is_flagged(probability: Column, threshold: float = BOT_THRESHOLD) -> Column:
    """Return whether a probability is at or above the bot threshold."""
    return probability >= threshold


def cross_entropy(probability: Column) -> Column:
    """Compute cross-entropy from the true-class probability, clipped to keep the loss finite."""
    return -log(greatest(least(probability, lit(1 - EPSILON)), lit(EPSILON)))


def at_least(value: Column, minimum: float) -> Column:
    """Check ``value >= minimum``, excluding NaN, which Spark orders above every number."""
    return (value >= minimum) & ~isnan(value)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either column is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    corr = when(F.abs(corr) <= _NEGLIGIBLE_CORRELATION, 0.0).otherwise(corr)
    return when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), corr)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3_600) * 3_600)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return when(millis.between(*_EPOCH_MILLIS_RANGE), timestamp_millis(millis))
