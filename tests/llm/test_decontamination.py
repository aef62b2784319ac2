"""Tests for benchmark decontamination, using synthetic benchmark items."""

import random
import re

from pyspark.sql.functions import lit

from botsift.llm import queries, queries_sql
from botsift.llm.decontamination import drop_contaminated, find_leaks
from botsift.session import create_local_dataframe
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, words
from tests.support import assert_matches_sql, assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(docs, items):
    def extract_ngrams(text, width):
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}

    ngrams_by_width = {
        n: [(doc_id, extract_ngrams(text, n)) for doc_id, text in docs]
        for n in (3, 4, 5)
    }
    leaks = set()
    for item_id, item in items:
        width = next((n for n in (5, 4, 3) if extract_ngrams(item, n)), None)
        for doc_id, doc_ngrams in ngrams_by_width.get(width, []):
            overlap = len(extract_ngrams(item, width) & doc_ngrams)
            total = len(extract_ngrams(item, width))
            if 5 * overlap >= 4 * total:
                leaks.add((doc_id, item_id, overlap, total, overlap / total))
    return list(leaks)


def test_leaks_near_threshold_match_brute_force(spark, any_plan):
    rng = random.Random(8)
    prefix = "which of the following is the".split()
    item_tokens = [
        prefix * (size > 20) + words(size, size)
        for size in (3, 4, 5, 9, 14, 24, 40, 70, 150)
    ]
    items = [(item_id, " ".join(tokens)) for item_id, tokens in enumerate(item_tokens)]
    items += [
        items[4],
        (50, items[4][1].upper()),
        (None, items[5][1]),
        (51, None),
        (52, "the of"),
    ]
    docs = []
    for doc_id in range(240):
        injected = list(rng.choice(item_tokens))
        injected = injected[
            : round(len(injected) * rng.choice([0.6, 0.8, 0.85, 0.9, 1, 1]))
        ]
        for i in rng.sample(range(len(injected)), rng.choice([0, 0, 1, 2])):
            injected[i] = "changed"
        leak = rng.choice([" ", ", ", "\n"]).join(injected).title()
        docs.append(
            (
                doc_id,
                f"{generate_text(20, doc_id + 500)} the of ({leak}) {' '.join(prefix)}",
            )
        )
    docs += [
        (900, None),
        (901, ""),
        (902, f"{generate_text(100_000, 1)} {items[6][1]}"),
        *docs[:20],
    ]

    leaks_df = find_leaks(
        create_local_dataframe(spark, docs, DOCUMENTS_SCHEMA),
        create_local_dataframe(spark, items, ITEMS_SCHEMA),
    )
    expected = brute_force_contamination(docs, items)
    assert {0.8, 1.0} < {leak[4] for leak in expected}
    assert_same_rows(leaks_df, expected)


def test_preserves_clean_rows_and_all_columns(spark, any_plan):
    item = generate_text(20, 1)
    rows = [
        (1, f"before {item} after"),
        (2, generate_text(30, 2)),
        (2, generate_text(30, 2)),
        (3, None),
        (None, ""),
    ]
    docs_df = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).select(
        lit(1).alias("hash"), lit(2).alias("item"), "*"
    )
    benchmark_df = create_local_dataframe(
        spark, [(7, item, 1)], f"{ITEMS_SCHEMA}, doc_id long"
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df, [(1, 2, *row) for row in rows[1:]])
    assert_same_rows(drop_contaminated(docs_df, benchmark_df.limit(0)), docs_df)


def test_benchmark_leaks_match_sql_on_sample_data(spark, data):
    assert_matches_sql(
        queries.benchmark_leaks(spark, data), data, queries_sql.BENCHMARK_LEAKS
    )
