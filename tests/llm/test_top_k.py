"""Tests for exact top-k search."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from botsift.llm import queries, queries_sql, top_k
from botsift.session import create_local_dataframe
from tests.support import assert_matches_sql, assert_same_rows

SPARSE_VECTOR_SCHEMA = "id long, weights map<string,long>"


def brute_force_top_k(query_rows, candidate_rows, k, exclude_self=True):
    results = []
    for query_id, query in query_rows:
        scores = sorted(
            (
                -sum(weight * candidate.get(term, 0) for term, weight in query.items()),
                candidate_id,
            )
            for candidate_id, candidate in candidate_rows
            if not (exclude_self and candidate_id == query_id)
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize("block_postings", [40, 1_000_000])
def test_sparse_rows_with_many_ties_match_brute_force(spark, block_postings):
    rng = random.Random(1)
    terms = ["common"] * 30 + [f"t{number}" for number in range(60)]
    rows = [
        (
            i - 50,
            {term: rng.randint(-2, 2) for term in rng.sample(terms, rng.randint(0, 5))},
        )
        for i in range(400)
    ]
    query_rows = rows[::20]
    result_df = top_k.search(
        create_local_dataframe(spark, query_rows, SPARSE_VECTOR_SCHEMA),
        create_local_dataframe(spark, rows, SPARSE_VECTOR_SCHEMA).repartition(5),
        7,
        block_postings=block_postings,
    )
    assert_same_rows(result_df, brute_force_top_k(query_rows, rows, 7))


def test_handles_invalid_rows_duplicates_and_column_name_conflicts(spark):
    valid_rows = [(1, {0: 0.5}), (2, {0: -1.5, 1: 2.0}), (3, {})]
    invalid_rows = [
        (4, None),
        (5, {0: None}),
        (6, {0: math.nan}),
        (7, {0: math.inf}),
        (None, {0: 9.0}),
    ]
    df = create_local_dataframe(
        spark, valid_rows + invalid_rows + valid_rows, "id int, weights map<int,double>"
    )
    df = df.withColumns(
        {name: lit("x") for name in ("score", "rank", "block", "entries")}
    )
    result_df = top_k.search(df, df, 10, exclude_self=False)
    assert_same_rows(
        result_df,
        [
            (*row[:3], float(row[3]))
            for row in brute_force_top_k(valid_rows, valid_rows, 10, False)
        ],
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, 0.001, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_local_dataframe(
        spark, [(vector,) for vector in vectors], "vector array<float>"
    )
    quantized = [
        row[0] for row in df.select(top_k.quantize(col("vector"), 256)).collect()
    ]
    assert quantized == [{0: 128, 2: -1}, {}, None, None, None, None]


def test_large_scores_are_exact_or_raise_overflow_error(spark):
    rows = [
        (1, {"a": 2**31 + 1}),
        (2, {"a": 2**31 + 3}),
        (3, {f"t{i}": 1 for i in range(50_000)}),
    ]
    large_df = create_local_dataframe(spark, rows, SPARSE_VECTOR_SCHEMA)
    assert_same_rows(
        top_k.search(large_df, large_df, 1), brute_force_top_k(rows, rows, 1)
    )
    overflow_df = create_local_dataframe(
        spark, [(1, {"a": 2**40})], SPARSE_VECTOR_SCHEMA
    )
    with pytest.raises(OverflowError):
        top_k.search(overflow_df, overflow_df, 1)


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = create_local_dataframe(spark, [(1, {"a": 1})], SPARSE_VECTOR_SCHEMA)
    assert top_k.search(df, df.limit(0), 3).count() == 0
    assert top_k.search(df.limit(0), df, 3).count() == 0


def test_nearest_embeddings_match_reference_sql(spark, data):
    assert_matches_sql(
        queries.nearest_embeddings(spark, data), data, queries_sql.NEAREST_EMBEDDINGS
    )
