"""Connected components using local merging within partitions and pointer jumping across them."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit
from pyspark.sql.types import StructType

from botsift.llm.batches import to_numpy
from botsift.llm.frames import MaterializedTable, lookup_join, materialize_with_stats

LINKS_SCHEMA = "id long, component long"


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the smallest ID reachable through this partition's edges."""
    if not (batches := list(batches)):
        return
    endpoints = np.concatenate(
        [to_numpy(column) for column in pa.Table.from_batches(batches).columns]
    )
    ids, node_indices = np.unique(endpoints, return_inverse=True)
    parents = np.arange(len(ids))
    edges = node_indices.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    is_non_root = ids[parents] != ids
    yield pa.record_batch(
        {"id": ids[is_non_root], "component": ids[parents[is_non_root]]}
    )


def _unresolved_nodes(star_edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with multiple parents, or a parent and children."""
    outgoing = star_edges.select(
        col("id").alias("component"), col("component").alias("target")
    )
    incoming = star_edges.select("component", lit(None).alias("target"))
    role_count = count("target") + F.max(isnull("target").cast("int"))
    by_id = outgoing.union(incoming).groupBy("component")
    node_stats = by_id.agg(F.min("target").alias("target"), role_count.alias("roles"))
    return node_stats.filter(col("roles") > 1).drop("roles")


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> MaterializedTable:
    """Return ``id, component`` for every node except each component's root (its smallest ID).

    ``edges`` must have two non-null integer columns. Each task merges about ``links_per_task``
    edges regardless of component size, and the number of iterations is logarithmic in that size.
    """
    edges = materialize_with_stats(
        edges.toDF("id", "component").to(StructType.fromDDL(LINKS_SCHEMA)), "links"
    )
    num_partitions = max(1, math.ceil(edges.count / links_per_task))
    partitioned = edges.rows.repartition(num_partitions)
    while True:
        star_edges = materialize_with_stats(
            partitioned.mapInArrow(_merge_local_components, LINKS_SCHEMA), "components"
        )
        if (
            num_partitions == 1
            or not (
                unresolved := materialize_with_stats(
                    _unresolved_nodes(star_edges.rows), "unsettled"
                )
            ).count
        ):
            return star_edges
        joined = lookup_join(
            star_edges.rows, unresolved, ["component"], "left", skewed=True
        )
        new_parent = coalesce("target", "component").alias("component")
        partitioned = joined.select("id", new_parent).repartition(num_partitions, "id")
