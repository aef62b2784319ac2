"""Skew-tolerant window operations over ordered groups of any size.

A window processes each group in a single task, which one very large dialog would overload. Ordinary
groups use plain windows, while hot groups are sorted across the cluster and split into consecutive
blocks. Windows then run within each block, and per-block summaries propagate results to later blocks.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    flatten,
    floor,
    ifnull,
    isnull,
    lead,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from botsift.functions.text import last_items
from botsift.operators.skew import ROW_ID_COL, SplitGroups, split_groups, with_row_ids
from botsift.session import union_all
from botsift.storage import materialize

BLOCK_COL = "_block"
POSITION_COL = "_place"
GROUP_SIZE_COL = "_group_size"

# Blocks are hash-partitioned, so the load is only balanced with several blocks per task.
_BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class Ordering:
    """The grouping keys, sort order and optional block split of a transformation's input."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    in_blocks: bool

    @property
    def unit(self) -> tuple[str, ...]:
        """The partition columns that identify a set of rows small enough for one task."""
        return (*self.keys, BLOCK_COL) if self.in_blocks else self.keys

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if the methods below would otherwise compute it twice."""
        return materialize(df, "blocks") if self.in_blocks else df

    def running_sums(
        self, df: DataFrame, sums: dict[str, Column], within: Sequence[str] = ()
    ) -> DataFrame:
        """Add inclusive running sums per group, further partitioned by the ``within`` columns."""
        running_window = self._window(*within).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_sums = df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in sums.items()}
        )
        if not self.in_blocks:
            return local_sums
        block_keys = [*self.unit, *within]
        block_totals = df.groupBy(block_keys).agg(
            *[F.sum(value).alias(name) for name, value in sums.items()]
        )
        preceding_window = self._across_blocks(*within).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover = struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in sums]
        )
        return (
            _join_carryover(
                local_sums, block_totals.withColumn("_carry", carryover), block_keys
            )
            .withColumns(
                {name: col(name) + zeroifnull(f"_carry.{name}") for name in sums}
            )
            .drop("_carry")
        )

    def sums_of_earlier_blocks(
        self, df: DataFrame, value_col: str, within: Sequence[str]
    ) -> DataFrame:
        """Sum ``value_col`` over all preceding blocks, for each block and ``within`` key."""
        block_totals = df.groupBy(*self.unit, *within).agg(
            F.sum(value_col).alias(value_col)
        )
        block_window = self._across_blocks(*within)
        last_block = F.max(BLOCK_COL).over(Window.partitionBy(*self.keys))
        # Forward-fill each sum up to and including the next block that contributes to it.
        fill_until = ifnull(lead(BLOCK_COL).over(block_window), last_block)
        cumulative = block_totals.withColumns(
            {value_col: F.sum(value_col).over(block_window), "_until": fill_until}
        )
        target_block = explode(sequence(col(BLOCK_COL) + 1, "_until"))
        return (
            cumulative.filter(col("_until") > col(BLOCK_COL))
            .withColumn(BLOCK_COL, target_block)
            .drop("_until")
        )

    def preceding_items(
        self, df: DataFrame, array_col: str, count: int, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the last ``count`` strings from ``array_col`` in preceding rows."""
        df = df.withColumn("_tail", _array_tail(col(array_col), count))
        result = df.withColumn(
            output_col, _preceding_block_tails(self._window(), count)
        )
        if self.in_blocks:
            carryover = _preceding_block_tails(self._across_blocks(), count)
            blocks = self._block_tails(df, count).withColumn("_carry", carryover)
            result = _join_carryover(result, blocks, self.unit).withColumn(
                output_col, concat("_carry", output_col)
            )
        return result.withColumn(output_col, last_items(col(output_col), count)).drop(
            "_tail", "_carry"
        )

    def _block_tails(self, df: DataFrame, count: int) -> DataFrame:
        reverse_order = [isnull("_tail"), *map(desc, self.order)]
        reverse_rank = F.row_number().over(
            Window.partitionBy(*self.unit).orderBy(reverse_order)
        )
        last_rows = df.withColumn("_back", reverse_rank).filter(col("_back") <= count)
        tails = sort_array(collect_list(struct("_back", "_tail")), asc=False)["_tail"]
        tail = _array_tail(flatten(array_compact(tails)), count)
        return last_rows.groupBy(*self.unit).agg(tail.alias("_tail"))

    def _window(self, *within: str) -> WindowSpec:
        return Window.partitionBy(*self.unit, *within).orderBy(*self.order)

    def _across_blocks(self, *within: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *within).orderBy(BLOCK_COL)


OrderedParts = list[tuple[DataFrame, Ordering]]


def _array_tail(items: Column, count: int) -> Column:
    return when(size(items) > 0, last_items(items, count))


def _preceding_block_tails(window: WindowSpec, count: int) -> Column:
    lags = [
        expr(f"lag(_tail, {offset}) IGNORE NULLS") for offset in range(count, 0, -1)
    ]
    empty_array = array().cast("array<string>")
    return concat(*[coalesce(lag.over(window), empty_array) for lag in lags])


def _join_carryover(
    df: DataFrame, blocks: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    # Comparing structs makes the join null-safe, consistent with window partitioning.
    carryover = blocks.select(struct(*join_keys).alias("_unit"), "_carry")
    return df.join(carryover, struct(*join_keys) == col("_unit"), "left").drop("_unit")


def rank_hot_rows(groups: SplitGroups, order: Sequence[str]) -> DataFrame:
    """Sort hot rows across the cluster, adding a 1-based ``POSITION_COL`` and ``GROUP_SIZE_COL``."""
    keys = groups.keys
    sort_keys = [*groups.keys, *order]
    partitioned = with_row_ids(groups.hot).repartitionByRange(
        groups.sizes.pieces, *sort_keys, ROW_ID_COL
    )
    sorted_df = partitioned.drop(ROW_ID_COL).sortWithinPartitions(sort_keys)
    id_cols = {
        BLOCK_COL: spark_partition_id(),
        POSITION_COL: monotonically_increasing_id(),
    }
    materialized = materialize(sorted_df.withColumns(id_cols), "sorted")

    # Range partitions are contiguous, so this has fewer rows than hot groups plus partitions.
    block_stats = materialized.groupBy(*keys, BLOCK_COL).agg(
        F.min(POSITION_COL).alias("first"), F.count("*").alias("size")
    )
    group_window = Window.partitionBy(*keys)
    num_preceding = F.sum("size").over(group_window.orderBy(BLOCK_COL)) - col("size")
    carryover = struct(
        (num_preceding + 1 - col("first")).alias("shift"),
        F.sum("size").over(group_window).alias("size"),
    )
    joined = _join_carryover(
        materialized,
        broadcast(block_stats.withColumn("_carry", carryover)),
        [*keys, BLOCK_COL],
    )
    return joined.withColumns(
        {
            POSITION_COL: col(POSITION_COL) + col("_carry.shift"),
            GROUP_SIZE_COL: col("_carry.size"),
        }
    ).drop(BLOCK_COL, "_carry")


def ordered_parts(groups: SplitGroups, order: Sequence[str]) -> OrderedParts:
    """The ordinary groups and, if there are any, the hot groups' blocks."""
    ordinary = groups.ordinary, Ordering(groups.keys, tuple(order), in_blocks=False)
    if groups.hot is None:
        return [ordinary]
    rows_per_block = (
        math.ceil(groups.sizes.rows / (_BLOCKS_PER_TASK * groups.sizes.pieces)) + 1
    )
    blocks = rank_hot_rows(groups, order).withColumn(
        BLOCK_COL, floor(col(POSITION_COL) / rows_per_block)
    )
    ordering = Ordering(groups.keys, tuple(order), in_blocks=True)
    return [ordinary, (blocks.drop(POSITION_COL, GROUP_SIZE_COL), ordering)]


def transform_ordered_groups(
    groups: SplitGroups,
    order: Sequence[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Unite what ``transform`` makes of the ordinary groups and of the hot groups' blocks."""
    return union_all(
        transform(*part).drop(BLOCK_COL) for part in ordered_parts(groups, order)
    )


def number_rows_in_groups(
    groups: SplitGroups, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group, sorted ascending by the ``order`` columns."""
    row_number = F.row_number().over(Window.partitionBy(*groups.keys).orderBy(*order))
    numbered = groups.ordinary.withColumn(output_col, row_number.cast("bigint"))
    if groups.hot is None:
        return numbered
    numbered_hot = rank_hot_rows(groups, order).withColumnRenamed(
        POSITION_COL, output_col
    )
    return numbered.unionByName(numbered_hot.drop(GROUP_SIZE_COL))


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Group rows by ``keys`` and number them with ``number_rows_in_groups``."""
    return number_rows_in_groups(split_groups(df, keys), order, output_col)
