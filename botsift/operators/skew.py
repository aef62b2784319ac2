"""Data skew handling: hot key detection, salted joins and skew-aware sorting."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from botsift.settings import SEED
from botsift.storage import materialize

GROUP_ROWS_SETTING = "spark.botsift.maxGroupRows"

# Cap on the number of hot groups. Any group beyond the cap holds under 1/10,000 of the rows.
MAX_HOT_GROUPS = 10_000

ROW_ID_COL = "_serial"

_SAMPLED_ROWS_PER_HOT_GROUP = 50
_TEXT_BYTES_PER_ROW = 200
_SPLITS_PER_PARTITION = 4
_MAX_TOP_PARTITIONS = 200


def max_group_rows(spark: SparkSession) -> int:
    """Return the size above which a group is always split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "500000"))


def _num_partitions(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class HotGroups:
    """A predicate matching rows in hot groups, their estimated row count and required task count.

    ``row_weight`` is the average row size, in short-row equivalents, of the group with the longest
    texts.
    """

    contains: Column
    rows: int
    pieces: int
    row_weight: float


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], text: str | None = None
) -> HotGroups | None:
    """Detect hot groups from a sample, returning None if there are none.

    A group's size is its row count, plus one for every 200 bytes in the ``text`` column. A group is
    hot if it exceeds ``max_group_rows``, or exceeds both a tenth of that and the average partition
    size. The estimate only selects the execution strategy; sampling error does not affect results.
    """
    spark = rows.sparkSession
    max_group_size = max_group_rows(spark)
    num_partitions = _num_partitions(spark)
    min_hot_size = max_group_size / 10

    key_hash = f"xxhash64({', '.join(['0', *keys])})"
    weight = (
        f"1D + ifnull(octet_length({text}), 0) / {_TEXT_BYTES_PER_ROW}"
        if text
        else "1D"
    )
    # Sample in proportion to row size so that groups with a few very large texts are not missed.
    sample_prob = (
        f"least(1D, ({weight}) * {_SAMPLED_ROWS_PER_HOT_GROUP / min_hot_size}D)"
    )
    sampled = rows.selectExpr(
        f"{key_hash} AS key_hash", f"{weight} AS weight", f"{sample_prob} AS chance"
    )
    sampled = sampled.filter(f"rand({SEED}) < chance")
    agg_exprs = expr("sum(weight / chance) AS size"), expr(
        "sum(1 / chance) AS num_rows"
    )
    group_sizes = (
        sampled.rollup("key_hash").agg(*agg_exprs).filter(col("size") > min_hot_size)
    )
    candidates = top_rows(group_sizes, [desc("size")], MAX_HOT_GROUPS + 1).collect()
    threshold = min(
        max((group.size for group in candidates), default=0) / num_partitions,
        max_group_size,
    )
    hot_groups = [
        group
        for group in candidates
        if group.key_hash is not None and group.size > threshold
    ]
    if not hot_groups:
        return None

    total_hot_size = sum(group.size for group in hot_groups)
    hash_literals = ", ".join(f"{group.key_hash}L" for group in hot_groups)
    return HotGroups(
        expr(f"{key_hash} IN ({hash_literals})"),
        math.ceil(sum(group.num_rows for group in hot_groups)),
        min(
            2 * math.ceil(total_hot_size / min_hot_size),
            _SPLITS_PER_PARTITION * num_partitions,
        ),
        max(group.size / group.num_rows for group in hot_groups),
    )


@dataclass(frozen=True)
class SplitGroups:
    """Rows divided into those of ordinary groups and, if there are any, those of hot groups."""

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    sizes: HotGroups | None = None


def split_groups(
    rows: DataFrame,
    keys: Sequence[str],
    groups: DataFrame | None = None,
    num_rows: int | None = None,
    text: str | None = None,
    gather: bool = False,
) -> SplitGroups:
    """Separate hot groups from non-skewed groups.

    ``groups``, with one row per key, is inner-joined to the rows; its other columns become part of
    the key. A small enough ``num_rows`` skips hot group detection. Bytes in the ``text`` column
    count towards a group's size. ``gather`` first repartitions the non-skewed rows by key.
    """
    fits_one_task = num_rows is not None and num_rows <= max_group_rows(
        rows.sparkSession
    )
    hot_groups = None if fits_one_task else find_hot_groups(rows, keys, text)
    ordinary_rows = rows.filter(~hot_groups.contains) if hot_groups else rows
    hot_rows = rows.filter(hot_groups.contains) if hot_groups else None
    if gather:
        ordinary_rows = ordinary_rows.repartition(*keys)
    if groups is None:
        return SplitGroups(tuple(keys), ordinary_rows, hot_rows, hot_groups)
    if hot_groups:
        # Safe to broadcast: one row for each of at most MAX_HOT_GROUPS keys.
        hot_rows = hot_rows.join(
            broadcast(groups.filter(hot_groups.contains)), list(keys)
        )
    all_keys = tuple(dict.fromkeys([*keys, *groups.columns]))
    return SplitGroups(
        all_keys, ordinary_rows.join(groups, list(keys)), hot_rows, hot_groups
    )


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a unique ``ROW_ID_COL`` so that even identical rows can be distributed across tasks.

    The IDs are materialized first. Otherwise a retried task could assign different IDs, and a
    shuffle on them would drop some rows and duplicate others.
    """
    return materialize(
        rows.withColumn(ROW_ID_COL, monotonically_increasing_id()), "hot-rows"
    )


def _with_hot_row_ids(groups: SplitGroups) -> DataFrame:
    ordinary_rows = groups.ordinary.withColumn(ROW_ID_COL, lit(0))
    return (
        ordinary_rows
        if groups.hot is None
        else ordinary_rows.unionByName(with_row_ids(groups.hot))
    )


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or left semi join, spreading the hot keys of ``rows`` across tasks.

    Adaptive query execution splits skewed joins only when both sides come directly from a shuffle,
    which is not the case when ``other`` is an aggregate. Instead, hot rows are salted and the
    matching rows of ``other`` are replicated once per salt value.
    """
    groups = split_groups(rows, keys)
    if groups.hot is None:
        return rows.join(other, list(keys), how)
    num_salts = groups.sizes.pieces
    salted = _with_hot_row_ids(groups).withColumn(
        "_salt", pmod(ROW_ID_COL, lit(num_salts))
    )
    max_salt = when(groups.sizes.contains, num_salts - 1).otherwise(0)
    replicated = other.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted.drop(ROW_ID_COL).join(replicated, [*keys, "_salt"], how).drop("_salt")


def sort_balanced(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows globally, allowing a hot sort key to span multiple partitions."""
    partitioned = _with_hot_row_ids(split_groups(rows, order)).repartitionByRange(
        *order, ROW_ID_COL
    )
    return partitioned.drop(ROW_ID_COL).sortWithinPartitions(*order)


def top_rows(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, for limits in the tens of thousands.

    Spark merges that many rows from every partition on one node, so the partition count is capped.
    """
    if _num_partitions(rows.sparkSession) > _MAX_TOP_PARTITIONS:
        rows = rows.repartition(_MAX_TOP_PARTITIONS)
    return rows.orderBy(*order).limit(limit)
