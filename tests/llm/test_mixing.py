"""Tests for hierarchical token budget allocation and mixture sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from botsift.llm import queries
from botsift.llm.mixing import ANY, MixtureConfig, leaf_budgets, sample_mixture
from botsift.session import create_local_dataframe
from tests.support import assert_same_rows

SOURCE_SIZES = {
    "web/en/large": 10_000,
    "web/en/small": 50,
    "web/de/only": 10_000,
    "books/en/one": 300,
    "books/de/two": 100,
}


@pytest.mark.parametrize(
    ("recipe", "budgets"),
    [
        # The small source's unused budget is reallocated only to its sibling.
        (MixtureConfig({("web",): 3}, total_tokens=800), [250, 50, 300, 100, 100]),
        # Unused budget is reallocated among book sources before it goes to web sources.
        (MixtureConfig(total_tokens=600), [100, 50, 150, 200, 100]),
        (MixtureConfig(total_tokens=2_400), [950, 50, 1_000, 300, 100]),
        (MixtureConfig(total_tokens=2_400, max_epochs=2), [700, 100, 800, 600, 200]),
        (
            MixtureConfig({(ANY, "de"): 0, ("books", "de"): 1}, share=9),
            [10_000, 50, 0, 300, 100],
        ),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(spark, recipe, budgets):
    rows = [(name.split("/"), tokens) for name, tokens in SOURCE_SIZES.items()]
    leaves_df = create_local_dataframe(spark, rows, "path array<string>, tokens long")
    actual = {
        "/".join(row.path): row.budget
        for row in leaf_budgets(leaves_df, 3, recipe).collect()
    }
    assert actual == dict(zip(SOURCE_SIZES, budgets, strict=True))


def test_fills_leaf_budgets_in_epoch_and_seeded_hash_order(spark, any_plan):
    rng = random.Random(7)
    sources = ["hot"] * 600 + ["rare"] * 40 + [None] * 100
    rows = [
        (doc_id, source, rng.randint(0, 40)) for doc_id, source in enumerate(sources)
    ]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, source string, size long"
    )
    config = MixtureConfig(
        {("hot",): 2, (None,): 0.5}, total_tokens=7_000, max_epochs=3, seed=11
    )

    hash_cols = [
        xxhash64(lit(11), lit(epoch).cast("long"), "doc_id") for epoch in range(3)
    ]
    hashes_by_doc = {
        row[0]: row[1:] for row in docs_df.select("doc_id", *hash_cols).collect()
    }
    expected = []
    for source, budget in (("hot", 4_000), ("rare", 2_000), (None, 1_000)):
        source_docs = [(doc_id, size) for doc_id, name, size in rows if name == source]
        candidates = [
            (n, hashes_by_doc[doc_id][n] % 2**64, doc_id, size)
            for n in range(3)
            for doc_id, size in source_docs
        ]
        for epoch, _, doc_id, size in sorted(candidates):
            if size / 2 > budget:
                break
            budget -= size
            expected += [(doc_id, epoch)] * (size > 0)
    mixture_df = sample_mixture(docs_df.repartition(5), ["source"], config, col("size"))
    assert_same_rows(
        mixture_df.filter("n_tokens > 0").select("doc_id", "epoch"), expected
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "a", "two words"),
        (3, "a", "two words"),
        (None, None, "long " * 300_000),
        (4, "silent", " "),
    ]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, path string, text string"
    )
    docs_df = docs_df.withColumns(
        {name: lit("x") for name in ("Epoch", "tokens", "draw")}
    )
    config = MixtureConfig(share=2, max_epochs=2)
    mixture_df = sample_mixture(docs_df, ["path"], config)
    assert mixture_df.columns == [
        "doc_id",
        "path",
        "text",
        "tokens",
        "draw",
        "n_tokens",
        "epoch",
    ]
    epoch_rows = [(1, 0), (2, 0), (3, 2), (3, 2), (None, 300_000)]
    expected = [(*row, epoch) for row in epoch_rows for epoch in (0, 1)]
    assert_same_rows(mixture_df.select("doc_id", "n_tokens", "epoch"), expected)


def test_rejects_invalid_mixture_config():
    for settings in (
        {"weights": {("a",): -1}},
        {"share": float("nan")},
        {"total_tokens": -5},
    ):
        with pytest.raises(ValueError):
            MixtureConfig(**settings)


def test_mixture_matches_domain_weights_on_sample_data(spark, data):
    token_counts = Counter()
    for row in queries.training_mixture(spark, data).collect():
        token_counts[row.domain] += row.n_tokens
    shares = {
        domain: count / token_counts.total() for domain, count in token_counts.items()
    }
    assert shares == pytest.approx({"web": 0.5, "books": 0.2, "news": 0.3}, abs=0.01)
