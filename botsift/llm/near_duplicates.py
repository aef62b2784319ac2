"""Near-duplicate detection using SetSketch LSH banding and exact Jaccard verification.

1. Sketch every document and deduplicate identical shingle sets.
2. Bucket sets by each band of registers. A bucket's pivot is the set with the most exact copies.
3. Group sets with their frequent pivots into *cells* of bounded size. Within a cell, compute the
   exact similarity of each pair that passes the sketch likelihood filter and is not already
   connected. This is linear in the corpus size, and connects most of even the largest cluster.
4. Screen buckets that still span several components by likelihood, one pair of blocks at a time.
   Then group the remaining candidates into cells and verify them in a second pass.

Candidate pairs are never materialized as rows: tasks emit cell assignments, or one link per set.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from botsift.llm import batches, set_sketch
from botsift.llm.batches import to_numpy
from botsift.llm.components import LINKS_SCHEMA, connected_components
from botsift.llm.frames import (
    MaterializedTable,
    prepare_for_python_workers,
    lookup_join,
    materialize_with_stats,
)
from botsift.llm.sieve import bloom_filter_join
from botsift.storage import materialize

_BYTES_PER_BATCH = 1 << 19
_PAIRS_PER_BATCH = 1 << 13
# Bands a set must share with a pivot for a first-pass comparison. Unrelated sets rarely share two.
_MIN_PIVOT_FREQUENCY = 3
# Fixed cost added to each set's shingle count, so that blocks of tiny sets stay bounded too.
_SET_OVERHEAD = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles is
    at least ``threshold``. Banding and screening each have a false negative rate of about
    ``miss_chance`` at the threshold, and a much lower one above it. More ``registers`` allow wider
    bands, and so fewer false positives. A task holds two blocks of about ``block_shingles`` each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    registers: int = 180
    miss_chance: float = 1e-6
    block_shingles: int = 300_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if not self.band_width:
            raise ValueError(
                "too few registers for this threshold and chance of a miss"
            )

    @property
    def band_width(self) -> int:
        """Maximum registers per band that keep the false negative rate within ``miss_chance``."""

        def false_negative_rate(width: int) -> float:
            return (1 - self.threshold**width) ** (self.registers // width)

        widths = range(1, self.registers + 1)
        return max(
            (
                width
                for width in widths
                if false_negative_rate(width) <= self.miss_chance
            ),
            default=0,
        )

    def is_reached(self, shared: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return whether each ratio meets the threshold. Division rounds correctly: 4 / 5 == 0.8."""
        return shared / total >= self.threshold

    def is_plausible(
        self, sketches: np.ndarray, sizes: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair could meet the threshold, given its set sizes and sketches."""
        sizes = sizes[pairs]
        left_share = sizes[0] / sizes.sum(axis=0)
        estimate, log_ratio = set_sketch.estimate_similarity(
            *sketches[pairs], left_share, self.threshold
        )
        is_likely = (estimate >= self.threshold) | (
            log_ratio <= -math.log(self.miss_chance)
        )
        return is_likely & self.is_reached(sizes.min(axis=0), sizes.max(axis=0))


def _sketch_texts(
    record_batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_batches(record_batches, "text", _BYTES_PER_BATCH):
        sizes, hashes = set_sketch.shingle_sets(batch["text"], config.shingle_words)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": sizes,
                "fingerprint": batches.as_binary(
                    set_sketch.fingerprints(sizes, hashes)
                ),
                "sketch": batches.as_binary(
                    set_sketch.build_sketches(sizes, hashes, config.registers)
                ),
            }
        )


def _rebatch_by_cell(
    record_batches: Iterator[pa.RecordBatch], payload_col: str
) -> Iterator[pa.Table]:
    return batches.rebatch_by_key(
        batches.split_batches(record_batches, payload_col, _BYTES_PER_BATCH), "cell"
    )


def _candidate_pairs(cells: pa.Table) -> Iterator[np.ndarray]:
    """Yield batches of index pairs for rows in the same cell but different components."""
    cell = to_numpy(cells["cell"])
    component = to_numpy(cells["component"])
    first_candidate = batches.run_stops(cell, component)
    pair_counts = batches.run_stops(cell) - first_candidate
    for chunk in batches.slice_by_weight(pair_counts, _PAIRS_PER_BATCH):
        left_indices = chunk.start + batches.lengths_to_run_ids(pair_counts[chunk])
        yield np.stack(
            [
                left_indices,
                batches.concat_ranges(first_candidate[chunk], pair_counts[chunk]),
            ]
        )


def _screen_candidates(
    record_batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """For each set, yield the home blocks (``other``) that may contain a near-duplicate."""
    for cells in _rebatch_by_cell(record_batches, "sketch"):
        sketches = batches.as_matrix(cells["sketch"], set_sketch.REGISTER_DTYPE)
        home_blocks, home_indices = np.unique(
            to_numpy(cells["home"]), return_inverse=True
        )
        sizes, assignments = to_numpy(cells["size"]), []
        for pairs in _candidate_pairs(cells):
            pairs = pairs[:, config.is_plausible(sketches, sizes, pairs)]
            assignments.append(
                np.unique(pairs * len(home_blocks) + home_indices[pairs[::-1]])
            )
        row_indices, block_indices = np.divmod(
            np.unique(np.concatenate(assignments)), len(home_blocks)
        )
        candidates = cells.select(["id", "component", "home"]).take(row_indices)
        yield from candidates.append_column(
            "other", [home_blocks[block_indices]]
        ).to_batches()


def _verify_candidates(
    record_batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify each cell's candidates by exact Jaccard similarity and yield a spanning forest."""
    for cells in _rebatch_by_cell(record_batches, "text"):
        sizes, hashes = set_sketch.shingle_sets(
            cells["text"].combine_chunks(), config.shingle_words
        )
        sketches = set_sketch.build_sketches(sizes, hashes, config.registers)
        unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        sets = np.split(shingle_ids, batches.lengths_to_offsets(sizes)[1:-1])
        shingle_mask = np.zeros(len(unique_hashes), np.int32)
        root = (
            batches.run_stops(to_numpy(cells["cell"]), to_numpy(cells["component"])) - 1
        )

        for pairs in _candidate_pairs(cells):
            pairs = pairs[:, root[pairs[0]] != root[pairs[1]]]
            left, right = pairs[:, config.is_plausible(sketches, sizes, pairs)]
            starts = np.flatnonzero(batches.run_starts(left))
            for row, candidates in zip(
                left[starts], np.split(right, starts)[1:], strict=True
            ):
                if not len(candidates := candidates[root[candidates] != root[row]]):
                    continue
                shingle_mask[sets[row]] = 1
                hits = shingle_mask.take(
                    np.concatenate(
                        [sets[candidate] for candidate in candidates.tolist()]
                    )
                )
                shingle_mask[sets[row]] = 0
                overlap = np.add.reduceat(
                    hits, batches.lengths_to_offsets(sizes[candidates])[:-1]
                )
                matches = candidates[
                    config.is_reached(overlap, sizes[row] + sizes[candidates] - overlap)
                ]
                if len(matches):
                    root[np.isin(root, root[matches])] = root[row]

        ids = to_numpy(cells["id"])
        is_non_root = ids != ids[root]
        yield pa.record_batch(
            {"id": ids[is_non_root], "component": ids[root[is_non_root]]}
        )


def _partition_by_cell(df: DataFrame) -> DataFrame:
    # Fix the partition count, because cells cost far more to process than their size suggests.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, "cell").sortWithinPartitions(
        "cell", "component"
    )


def _canonical_pair(left_col: str, right_col: str) -> list[Column]:
    return [least(left_col, right_col), greatest(left_col, right_col)]


def _verified_links(
    texts: DataFrame, assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Shuffle texts to their assigned cells and return the links verified in each cell."""
    cell_texts = lookup_join(
        texts, materialize_with_stats(assignments.distinct(), "visits"), ["id"]
    )
    return _partition_by_cell(cell_texts).mapInArrow(
        lambda it: _verify_candidates(it, config), LINKS_SCHEMA
    )


def _bucket_members(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``bucket, id, size, copies`` for every LSH bucket with more than one set."""
    band_bytes = config.band_width * set_sketch.REGISTER_DTYPE.itemsize
    band_indices = sequence(lit(0), lit(config.registers // config.band_width - 1))
    bands = sets.withColumn("band", explode(band_indices))
    bucket = xxhash64(
        "band", substring("sketch", col("band") * band_bytes + 1, band_bytes)
    )
    bands = bands.select(bucket.alias("bucket"), "id", "size", "copies")

    shared_buckets = (
        bands.groupBy("bucket").count().filter(col("count") > 1).select("bucket")
    )
    members = bloom_filter_join(
        bands,
        materialize_with_stats(shared_buckets, "buckets"),
        ["bucket"],
        "left_semi",
        skewed=True,
    )
    return materialize(members, "members")


def _with_blocks(df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add a ``block`` column, salting each ``anchor`` to keep its blocks bounded in size."""
    df = materialize(df, "anchors")
    num_blocks = ceil(F.sum(col("size") + _SET_OVERHEAD) / config.block_shingles)
    hot_anchors = (
        df.groupBy("anchor").agg(num_blocks.alias("blocks")).filter(col("blocks") > 1)
    )
    df = lookup_join(
        df,
        materialize_with_stats(hot_anchors, "crowded"),
        ["anchor"],
        "left",
        skewed=True,
    )
    salt = pmod(xxhash64("id", "anchor"), coalesce("blocks", lit(1)))
    return df.withColumn("block", xxhash64("anchor", salt))


def _assign_pivot_cells(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each set to one cell per frequent pivot, and replicate each pivot to all its cells."""
    pivot = max_by("id", struct("copies", bitwise_not("id"))).alias("anchor")
    pivots = materialize_with_stats(members.groupBy("bucket").agg(pivot), "pivots")
    non_pivots = lookup_join(members, pivots, ["bucket"], skewed=True).filter(
        "id != anchor"
    )
    frequent_pairs = (
        non_pivots.groupBy("id", "anchor", "size")
        .count()
        .filter(col("count") >= _MIN_PIVOT_FREQUENCY)
    )
    pair_ids = explode(array("id", "anchor")).alias("id")
    assignments = _with_blocks(frequent_pairs, config).select(
        col("block").alias("cell"), pair_ids
    )
    return assignments.withColumn("component", col("id"))


def _unresolved_bucket_members(
    members: DataFrame, components: MaterializedTable, block_rows: int
) -> DataFrame:
    """Return the members of buckets that span several components, with the largest as ``main``."""
    labeled = lookup_join(members.drop("copies"), components, ["id"], "left")
    labeled = materialize(
        labeled.withColumn("component", coalesce("component", "id")), "placed"
    )
    component_sizes = labeled.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        max_by("component", struct("count", bitwise_not("component"))).alias("main"),
        ceil(F.max("count") / block_rows).alias("main_blocks"),
        ceil((F.sum("count") - F.max("count")) / block_rows).alias("stray_blocks"),
    )
    return lookup_join(
        labeled,
        materialize_with_stats(buckets.filter("stray_blocks > 0"), "open"),
        ["bucket"],
        skewed=True,
    )


def _bucket_cells(members: DataFrame) -> DataFrame:
    """Split unresolved buckets into cells that together cover every unconnected pair.

    Sets outside the main component fill a bucket's first blocks, which are paired with every other
    block. Blocks of the main component are already connected, so are not paired with each other.
    """
    minor_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    in_main = col("component") == col("main")
    id_hash = xxhash64("id")
    own_block = when(in_main, minor_blocks + pmod(id_hash, main_blocks)).otherwise(
        pmod(id_hash, minor_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(in_main, minor_blocks).otherwise(minor_blocks + main_blocks) - 1
    )
    replicated = members.withColumn("own", own_block).withColumn(
        "other", explode(array_remove(paired_blocks, own_block))
    )
    cell = xxhash64("bucket", *_canonical_pair("own", "other"))
    return replicated.select(cell.alias("cell"), "id", "component")


def _assign_home_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each set a ``home`` block by the most common main component of its unresolved buckets.

    Sets inside and outside that component get separate blocks, so its many members are only
    compared with the few non-members.
    """
    main_counts = members.groupBy("id", "component", "size", "main").count()
    main_component = max_by("main", struct("count", "main"))
    anchor = xxhash64(main_component, main_component == col("component")).alias(
        "anchor"
    )
    home_blocks = _with_blocks(
        main_counts.groupBy("id", "component", "size").agg(anchor), config
    )
    return home_blocks.select("id", col("block").alias("home"))


def _assign_candidate_cells(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each set that passes screening to one cell per home block of its candidate matches."""
    cell_sketches = (
        _bucket_cells(members)
        .join(_assign_home_blocks(members, config), "id")
        .join(sets, "id")
    )
    candidates = _partition_by_cell(cell_sketches.drop("copies")).mapInArrow(
        lambda it: _screen_candidates(it, config),
        "id long, component long, home long, other long",
    )
    cell = xxhash64(*_canonical_pair("home", "other"))
    return candidates.select(cell.alias("cell"), "id", "component")


def _find_components(
    texts: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> MaterializedTable:
    members = _bucket_members(sets, config)
    # Join the full corpus only once, materializing the texts that either pass may need.
    candidate_ids = materialize_with_stats(members.select("id").distinct(), "involved")
    texts = materialize(
        bloom_filter_join(texts, candidate_ids, ["id"], "left_semi"), "texts"
    )

    components = connected_components(
        _verified_links(texts, _assign_pivot_cells(members, config), config)
    )
    unresolved = _unresolved_bucket_members(
        members, components, math.ceil(config.block_shingles / _SET_OVERHEAD)
    )
    links = _verified_links(
        texts, _assign_candidate_cells(unresolved, sets, config), config
    )
    return connected_components(components.rows.union(links))


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each input row of ``doc_id, text``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    The threshold is inclusive. Texts are compared in full, regardless of length.

    Null texts and texts without words have no shingles and no links. Rows with a null id have no
    links either. All of these are kept. Ids should be unique, but duplicate rows get the same
    result. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    schema = "id long, size long, fingerprint binary, sketch binary"
    sketches = prepare_for_python_workers(texts).mapInArrow(
        lambda it: _sketch_texts(it, config), schema
    )
    sketches = materialize(sketches, "sketches")

    valid_sketches = sketches.filter(isnotnull("id") & (col("size") > 0))
    by_fingerprint = valid_sketches.groupBy("fingerprint", "size", "sketch")
    sets = materialize(
        by_fingerprint.agg(F.min("id").alias("id"), count("*").alias("copies")), "sets"
    )
    components = _find_components(texts, sets.drop("fingerprint"), config)

    duplicated_sets = materialize_with_stats(
        sets.filter(col("copies") > 1).select("fingerprint", "id"), "copied"
    )
    df = sketches.select(col("id").alias("doc_id"), "size", "fingerprint")
    df = lookup_join(df, duplicated_sets, ["fingerprint"], "left", skewed=True)
    df = df.withColumn("id", when(isnotnull("doc_id"), coalesce("id", "doc_id")))
    component = coalesce("component", "id")
    return lookup_join(df, components, ["id"], "left", skewed=True).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, with all columns, one per non-null id."""
    by_id = (
        near_duplicate_groups(docs, config)
        .filter(isnotnull("doc_id"))
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    duplicates = materialize_with_stats(
        id_stats.filter(~col("kept") | (col("rows") > 1)), "duplicates"
    )
    result = bloom_filter_join(docs, duplicates, ["doc_id"], "left_anti")
    if not (repeated_ids := duplicates.rows.filter("kept")).isEmpty():
        result = result.union(
            docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        )
    return result.to(docs.schema)
