"""Exact top-k inner product search with term-at-a-time scoring.

Candidates and queries are partitioned into blocks of bounded size, and each pair of blocks is
processed in a task. The task builds an inverted index of its candidates, accumulates the posting
lists into a dense score array, and selects each query's top k with a partial sort. Spark then
merges the per-block results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_values,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from botsift.llm.batches import flatten_lists, lengths_to_run_ids, run_starts, to_numpy
from botsift.llm.frames import get_parallelism
from botsift.storage import materialize

# Number of scores accumulated per batch; small enough to fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 17
# A posting list that covers more than this fraction of its block is stored as a dense row.
_DENSITY_THRESHOLD = 0.2


def is_finite(value: Column) -> Column:
    """Return whether a number is not null, NaN or infinite."""
    return coalesce(F.abs(value.cast("double")) < math.inf, lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Convert a dense vector to a sparse map from index to ``floor(scale * component)``.

    Returns null if the vector is null or has a non-finite component.
    """
    indices = transform(vector, lambda _, i: i)
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    sparse = map_filter(
        map_from_arrays(indices, quantized), lambda _, value: value != 0
    )
    return when(forall(vector, is_finite), sparse)


def _posting_lists(vectors: pa.Table, include_terms: pa.Array | None = None) -> dict:
    """Map each term to its row positions and weights, restricted to ``include_terms`` if given."""
    lengths, entries = flatten_lists(vectors["entries"].combine_chunks())
    postings = pa.Table.from_struct_array(entries).append_column(
        "row", [lengths_to_run_ids(lengths)]
    )
    if include_terms is not None:
        postings = postings.filter(pc.is_in(postings["key"], include_terms))
    terms, weights, positions = map(to_numpy, postings.sort_by("key").columns)
    starts = np.flatnonzero(run_starts(terms))
    posting_lists = zip(
        np.split(positions, starts)[1:], np.split(weights, starts)[1:], strict=True
    )
    return dict(zip(terms[starts], posting_lists, strict=True))


def _build_inverted_index(candidates: pa.Table, queries: pa.Table) -> dict:
    """Build posting lists for the query terms, storing dense ones as ``(None, dense_weights)``."""
    query_terms = pc.unique(pc.struct_field(pc.list_flatten(queries["entries"]), "key"))
    index = _posting_lists(candidates, query_terms)
    for term, (positions, weights) in index.items():
        if len(positions) > _DENSITY_THRESHOLD * len(candidates):
            dense_weights = np.zeros(len(candidates), weights.dtype)
            dense_weights[positions] = weights
            index[term] = None, dense_weights
    return index


def _accumulate_scores(scores: np.ndarray, queries: pa.Table, index: dict) -> None:
    for term, (query_positions, query_weights) in _posting_lists(queries).items():
        if term in index:
            positions, weights = index[term]
            target = (
                query_positions
                if positions is None
                else np.ix_(query_positions, positions)
            )
            scores[target] += np.outer(query_weights, weights)


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores, with ties in column order."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1) <= remaining_slots))
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, dtype: type
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype))]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("id")
        ids = to_numpy(candidates["id"])
        index = _build_inverted_index(candidates, queries)
        batch_size = max(16, _SCORES_PER_BATCH // len(ids))
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            scores = np.zeros((len(batch), len(ids)), dtype)
            _accumulate_scores(scores, batch, index)
            rows, columns = _select_top_k(scores, k)
            results.append(
                (to_numpy(batch["id"])[rows], ids[columns], scores[rows, columns])
            )
    columns = [np.concatenate(chunks) for chunks in zip(*results, strict=True)]
    return pa.table(columns, names=["query_id", "id", "score"])


def _prepare_vectors(df: DataFrame, weight_type: str) -> tuple[DataFrame, int, float]:
    """Return valid vectors deduplicated by id, their entry-plus-row count, and the maximum norm."""
    weights = transform_values("weights", lambda _, weight: weight.cast(weight_type))
    valid_rows = df.filter(
        col("id").isNotNull() & forall(map_values("weights"), is_finite)
    )
    by_id = valid_rows.groupBy(col("id").cast("long").alias("id"))
    vectors = materialize(
        by_id.agg(F.max(map_entries(weights)).alias("entries")), "vectors"
    )
    squared_norm = aggregate(
        "entries.value", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    size, max_norm = vectors.agg(
        F.sum(F.size("entries") + 1), sqrt(F.max(squared_norm))
    ).first()
    return vectors, size or 1, max_norm or 0.0


def _replicate_across_blocks(
    vectors: DataFrame,
    block_col: str,
    other_block_col: str,
    block_counts: dict[str, int],
) -> DataFrame:
    other_block = explode(sequence(lit(0), lit(block_counts[other_block_col] - 1)))
    block = pmod(xxhash64("id"), lit(block_counts[block_col])).cast("int")
    return vectors.select(
        "id", "entries", block.alias(block_col), other_block.alias(other_block_col)
    )


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    block_postings: int = 1_000_000,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id, rank, id, score``.

    Both inputs need an integer ``id`` and a ``weights`` map from term to number; other columns are
    ignored. Integer weights give exact integer scores, or raise ``OverflowError`` if those might
    not fit in 64 bits. Each task holds about ``block_postings`` entries from each input.

    Ties are broken by ascending id. Pairs with no term in common, including empty vectors, score 0
    and are ranked normally. Rows with a null id, a null map or a non-finite weight are dropped.
    Rows are deduplicated by id, keeping the one whose entries sort highest. A query returns all
    candidates if there are fewer than ``k``, and no rows if there are none.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema["weights"].dataType.valueType, IntegralType)
        for df in inputs
    )
    score_type, dtype = ("long", np.int64) if is_integral else ("double", np.float64)
    queries, query_size, query_norm = _prepare_vectors(queries, score_type)
    candidates, candidate_size, candidate_norm = _prepare_vectors(
        candidates, score_type
    )
    if is_integral and query_norm * candidate_norm >= 2**63:
        raise OverflowError(
            "the scores may not fit in 64 bits; pass the weights as doubles"
        )

    block_counts = {
        "query_block": math.ceil(query_size / block_postings),
        "block": max(
            math.ceil(candidate_size / block_postings),
            2 * get_parallelism(queries.sparkSession),
        ),
    }
    num_partitions = math.prod(block_counts.values())
    query_blocks = _replicate_across_blocks(
        queries, "query_block", "block", block_counts
    ).repartition(num_partitions, *block_counts)
    candidate_blocks = _replicate_across_blocks(
        candidates, "block", "query_block", block_counts
    ).repartition(num_partitions, *block_counts)
    k_per_block = k + exclude_self
    block_results = (
        query_blocks.groupBy(*block_counts)
        .cogroup(candidate_blocks.groupBy(*block_counts))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k_per_block, dtype),
            f"query_id long, id long, score {score_type}",
        )
    )
    if exclude_self:
        block_results = block_results.filter(col("query_id") != col("id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return block_results.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
