"""Balance shards by bytes, tokens and rows simultaneously using vector bin packing.

Each document group is a vector of its bytes, tokens and rows, normalized by the per-shard target.
Groups are assigned largest first to the shard whose residual capacity has the greatest dot product
with that vector (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

The heuristic is sequential, so the work is split into independent *lanes*. The few heavy groups are
packed first, in one lane. The rest are hash-partitioned into lanes of bounded size, each of which
fills its share of the remaining capacity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from botsift.llm.batches import run_starts, to_numpy
from botsift.llm.frames import (
    lookup_join,
    or_empty,
    materialize_with_stats,
    unpack_row,
    pack_row,
    word_count,
)
from botsift.storage import materialize

ROW_OVERHEAD_BYTES = 16

_MEASURES = ("bytes", "tokens", "rows")
# A group is heavy if any measure reaches this fraction of a shard, giving at most 192 per shard.
_HEAVY_SHARE = 1 / 64
_HEAVY_LANE = -1
# Groups are salted into parts for counting and numbering, so no task processes a whole large group.
_PARTS_PER_SHARD = 32
_MIN_PARTS = 1024
_MIN_LANE_PARTS_PER_SHARD = 50


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray, priorities: np.ndarray
) -> np.ndarray:
    """Assign each demand vector, largest first, to the bin with the greatest weighted dot product.

    Residual capacity can go negative only for the highest-priority measures, so a bin that one
    group has overfilled with rows still receives its share of bytes.
    """
    residual = capacity.copy()
    weighted_demands = demands * priorities
    min_residual = np.where(priorities == priorities.max(), -np.inf, 0)
    bins = np.empty(len(demands), np.int32)
    for item in np.argsort(-(demands * weighted_demands).sum(axis=1), kind="stable"):
        bins[item] = best_bin = (residual @ weighted_demands[item]).argmax()
        residual[best_bin] = np.maximum(
            residual[best_bin] - demands[item], min_residual
        )
    return bins


def _pack_lane(
    parts: pa.Table,
    target_load: np.ndarray,
    residual: np.ndarray,
    priorities: np.ndarray,
):
    """Add each part's ``shard`` and its row offset (``before``) within that shard and lane."""
    parts = parts.sort_by([(name, "ascending") for name in ("item", "group", "part")])
    loads = np.column_stack([to_numpy(parts[measure]) for measure in _MEASURES])
    is_item_start = run_starts(to_numpy(parts["item"]))
    demands = np.add.reduceat(loads, np.flatnonzero(is_item_start)) / target_load
    capacity = residual / residual.sum(axis=0) * demands.sum(axis=0)
    # Rotate the shard order per lane, so that ties do not all resolve to the same shard.
    rotation = max(0, parts["lane"][0].as_py())
    bins = (
        pack_bins(demands, np.roll(capacity, -rotation, axis=0), priorities) + rotation
    ) % len(residual)
    shards = bins[is_item_start.cumsum() - 1]

    order = np.argsort(shards, kind="stable")
    preceding_rows = loads[order, -1].cumsum() - loads[order, -1]
    row_offsets = np.empty(len(parts), np.int64)
    row_offsets[order] = preceding_rows - np.maximum.accumulate(
        preceding_rows * run_starts(shards[order])
    )
    return parts.append_column("shard", [shards]).append_column("before", [row_offsets])


def _place_parts(
    parts: DataFrame, num_shards: int, priorities: np.ndarray, parts_per_lane: int
) -> DataFrame:
    """Assign the materialized parts to shards, returning ``group, part, shard, first_slot``."""
    num_parts, *totals = parts.agg(count("*"), *map(F.sum, _MEASURES)).first()
    target_load = np.array([(total or 1) / num_shards for total in totals])

    def pack_by_lane(df: DataFrame, lane: Column, residual: np.ndarray) -> DataFrame:
        df = df.select(
            lane.cast("long").alias("lane"), "item", "group", "part", *_MEASURES
        )
        assignments = df.groupBy("lane").applyInArrow(
            lambda table: _pack_lane(table, target_load, residual, priorities),
            f"{', '.join(f'{name} long' for name in df.columns)}, shard int, before long",
        )
        return materialize(assignments, "placed-groups")

    # Pack a group that fits in one shard as a single item. Pack all other parts individually.
    sums = (F.sum(measure).alias(f"group_{measure}") for measure in _MEASURES)
    groups = parts.groupBy("group").agg(count("*").alias("parts"), *sums)
    colocated_groups = materialize_with_stats(
        groups.filter((col("parts") > 1) & (col("group_bytes") <= target_load[0])),
        "united",
    )
    item = xxhash64("group", when(isnull("parts"), col("part")))
    items = lookup_join(parts, colocated_groups, ["group"], "left").withColumn(
        "item", item
    )
    shares = [
        coalesce(f"group_{measure}", measure) / target
        for measure, target in zip(_MEASURES, target_load.tolist(), strict=True)
    ]
    is_heavy = greatest(*shares) >= _HEAVY_SHARE

    residual = np.ones((num_shards, len(_MEASURES)))
    heavy_parts = pack_by_lane(items.filter(is_heavy), lit(_HEAVY_LANE), residual)
    for shard, *load in heavy_parts.groupBy("shard").sum(*_MEASURES).collect():
        residual[shard] -= np.array(load) / target_load
    num_partitions = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(
        num_partitions, num_parts // (_MIN_LANE_PARTS_PER_SHARD * num_shards)
    )
    num_lanes = max(1, parallelism, math.ceil(num_parts / parts_per_lane))
    light_parts = pack_by_lane(
        items.filter(~is_heavy), pmod("item", lit(num_lanes)), residual.clip(1e-12)
    )

    assignments = heavy_parts.unionByName(light_parts)
    lane_counts = assignments.groupBy("shard", "lane").agg(F.sum("rows").alias("rows"))
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("rows")
    lane_offsets = lane_counts.select("shard", "lane", preceding_rows.alias("start"))
    first_slot = (col("start") + col("before")).alias("first_slot")
    return assignments.join(lane_offsets, ["shard", "lane"]).select(
        "group", "part", "shard", first_slot
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    group: Column | str = "text",
    tokens: Column | None = None,
    priorities: tuple[float, float, float] = (64.0, 1.0, 1.0),
    lane_parts: int = 200_000,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to rows with a ``doc_id`` and a ``text``.

    ``size`` is the text's UTF-8 byte length plus 16, and slots are contiguous from 0 in each shard.
    Rows with the same ``group`` are colocated, unless their total bytes exceed the per-shard
    target, in which case the group is split across shards. ``tokens`` defaults to the word count.
    ``priorities`` weight bytes, tokens and rows when all three cannot be balanced. A task packs at
    most about ``lane_parts`` groups.

    A null or empty text has zero bytes and tokens, and null is a valid group key. Ties are broken
    by the hash of the group, then by id. Duplicate rows each get a slot. With few groups, some
    shards stay empty. Existing columns with the same names as the added ones are overwritten.
    """
    if num_shards < 1:
        raise ValueError("num_shards must be at least 1")
    parts_per_group = max(_MIN_PARTS, _PARTS_PER_SHARD * num_shards)
    tokens = (
        word_count("text") if tokens is None else greatest(tokens.cast("long"), lit(0))
    )
    keyed = docs.select(
        pack_row(),
        xxhash64(group).alias("group"),
        pmod(xxhash64("doc_id"), lit(parts_per_group)).alias("part"),
        (octet_length(or_empty("text")).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "bytes"
        ),
        tokens.alias("tokens"),
        lit(1).alias("rows"),
    )
    parts = keyed.groupBy("group", "part").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
    parts = materialize(parts, "groups")
    assignments = _place_parts(parts, num_shards, np.array(priorities), lane_parts)

    row_number = F.row_number().over(
        Window.partitionBy("group", "part").orderBy("row.doc_id")
    )
    return unpack_row(
        keyed.join(assignments, ["group", "part"]),
        size=col("bytes"),
        shard=col("shard"),
        slot=col("first_slot") + row_number - 1,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned as ``shard=N``.

    A shard may span several Parquet files. Reading them in filename order gives rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
