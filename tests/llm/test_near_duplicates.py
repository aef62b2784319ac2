"""Tests for SetSketch, connected components and near-duplicate grouping."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from botsift.llm import queries, queries_sql, set_sketch
from botsift.llm.components import connected_components
from botsift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from botsift.session import create_local_dataframe
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, words
from tests.support import assert_matches_sql, assert_same_rows


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_near_duplicates(docs, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    group_ids = find_connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            doc_id == group_ids[doc_id],
        )
        for doc_id in shingle_sets
    ]


def apply_random_edits(tokens, n_edits, rng):
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = f"edit{rng.random()}"
    return edited


def sketches_of(texts, n_registers):
    return set_sketch.build_sketches(
        *set_sketch.shingle_sets(pa.array(texts), 1), n_registers
    )


def test_union_sketch_equals_elementwise_max_of_sketches():
    left_text = generate_text(3, 1)
    right_text = generate_text(4_000, 2)
    left, right, union, empty = sketches_of(
        [left_text, right_text, f"{right_text} {left_text}", ""], 180
    )
    assert np.array_equal(np.maximum(left, right), union)
    assert left.all() and not empty.any()


@pytest.mark.parametrize(
    ("only_left", "only_right"), [(0, 0), (50, 50), (0, 100), (900, 100)]
)
def test_joint_estimate_approximates_jaccard_similarity(only_left, only_right):
    common = generate_text(400, 1)
    texts = [
        f"{common} {generate_text(only_left, 2)}",
        f"{common} {generate_text(only_right, 3)}",
    ]
    left, right = sketches_of(texts, 4_096)[:, None]
    left_fraction = np.array([(400 + only_left) / (800 + only_left + only_right)])
    similarity = 400 / (400 + only_left + only_right)
    estimate, odds = set_sketch.estimate_similarity(
        left, right, left_fraction, similarity
    )
    assert estimate[0] == pytest.approx(similarity, abs=0.02)
    assert -0.01 < odds[0] < 6


def test_finds_connected_components_across_multiple_tasks(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-5_000, 5_000), 900)
    chain = list(zip(nodes[:300], nodes[1:301], strict=True))
    star = [(nodes[301], leaf) for leaf in nodes[302:600]]
    edges = (
        chain
        + star
        + [tuple(rng.sample(nodes[600:], 2)) for _ in range(150)]
        + chain[:9]
    )
    components = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), links_per_task=130
    )
    expected = [
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(components.rows, expected)


@pytest.fixture(scope="module")
def hard_corpus():
    """Build a corpus with a large group spanning the threshold, an edit chain and shared passages."""
    rng = random.Random(4)
    base_tokens = words(120, 1)
    chain_tokens = words(100, 2)
    shared_passage = words(60, 3)
    doc_tokens = [
        apply_random_edits(base_tokens, rng.randint(1, 10), rng) for _ in range(200)
    ] + [words(30, 4)] * 150
    for _ in range(25):
        doc_tokens.append(chain_tokens := apply_random_edits(chain_tokens, 2, rng))
    doc_tokens += [
        shared_passage + words(rng.randint(5, 30), 100 + seed) for seed in range(80)
    ]
    for seed in range(200, 230):
        doc_tokens += [words(51, seed), words(41 - seed % 2, seed)]
    rng.shuffle(doc_tokens)
    return [(doc_id - 9, " ".join(tokens)) for doc_id, tokens in enumerate(doc_tokens)]


def test_groups_match_brute_force_with_small_blocks(spark, hard_corpus, any_plan):
    config = SimilarityConfig(shingle_words=2, block_shingles=6_000)
    groups_df = near_duplicate_groups(
        create_local_dataframe(spark, hard_corpus, DOCUMENTS_SCHEMA), config
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(hard_corpus, 2))


def test_handles_edge_cases_with_five_word_shingles(spark, hard_corpus):
    long_text = generate_text(150_000, 9)
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one\x0b",
        "É",
        "é",
        "a b",
        "A\r\nB",
        "b a",
        "a\xa0b",
        "\0",
    ]
    docs = hard_corpus + list(
        enumerate([*edge_cases, long_text, f"{long_text} more"], 1_000)
    )
    assert_same_rows(
        near_duplicate_groups(create_local_dataframe(spark, docs, DOCUMENTS_SCHEMA)),
        brute_force_near_duplicates(docs, 5),
    )


def test_keeps_one_row_per_group_with_all_columns(spark, any_plan):
    text = generate_text(200, 1)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (7, None),
        (8, None),
        (None, text),
    ]
    extra_cols = [lit(name).alias(name) for name in ("kept", "rows", "id", "a.b")]
    docs_df = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).select(
        *extra_cols, "*"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"), [(i, "kept") for i in (2, 7, 8, None)]
    )


def test_rejects_invalid_similarity_config():
    for settings in ({"threshold": 0}, {"shingle_words": 0}, {"registers": 4}):
        with pytest.raises(ValueError):
            SimilarityConfig(**settings)


def test_near_duplicates_match_sql_on_sample_data(spark, data):
    result_df = queries.near_duplicate_documents(spark, data)
    assert_matches_sql(result_df, data, queries_sql.NEAR_DUPLICATE_DOCUMENTS)
