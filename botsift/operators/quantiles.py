"""Approximate percentiles using mergeable sketches, which avoids sorting a group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

PERCENTILES = (10, 50, 90, 99)


def approximate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the approximate ``value`` per group and ``pct``, with exact group ``num_rows``."""
    fractions = [pct / 100 for pct in percentiles]
    aggregated = df.groupBy(*group_cols).agg(
        count("*").alias("num_rows"),
        percentile_approx(value_col, fractions, int(1 / rank_error)).alias("values"),
    )
    by_pct = explode(map_from_arrays(lit(list(percentiles)), "values")).alias(
        "pct", "value"
    )
    return aggregated.select(*group_cols, "num_rows", by_pct).select(
        *group_cols, "pct", "num_rows", "value"
    )
