"""Tests for documents, term counts, vocabularies and TF-IDF. All chat texts are synthetic."""

import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from botsift.errors import UntrainableError
from botsift.functions import terms
from botsift.operators import documents, messages, vocabulary
from botsift.operators.documents import Documents
from botsift.plans import preparation, preparation_sql
from botsift.session import create_local_dataframe
from botsift.settings import Features
from botsift.sources.corpus import TableCorpus
from botsift.sources.tables import ParquetTableStore
from tests.support import (
    assert_same_rows,
    count_terms,
    append_input_files,
    create_input_df,
    collect_sorted_rows,
    run_sql,
)

TOKENLESS_TEXTS = ["", " ", None, "a", "I ? !", "😀😀"]
SIMPLE_TEXTS = ["x_y 42", "Red FOX", "red-hen's", "fox\nred", "Привет, МИР"]
EDGE_CASE_TEXTS = [
    "cafe\u0301 noir",
    "İİ",
    "ΟΔΟΣ ΟΔΟΣ.",
    "𐐀𐐁 𐐀",
    "(intercept)",
    "one two three four five",
]
SAMPLE_TEXTS = TOKENLESS_TEXTS + SIMPLE_TEXTS + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def odd_dialogs():
    rng = random.Random(2)
    rows = [
        (
            dialog_id,
            "train",
            rng.randrange(40),
            0,
            rng.choice(["0", "00"]),
            rng.choice(SAMPLE_TEXTS),
        )
        for dialog_id in ["long"] * 90 + ["short", "brief", "brief"]
    ]
    return (
        rows
        + [("mute", "train", 0, 0, "0", "?")] * 9
        + [("echo", "train", 0, 0, "0", "ha")] * 20
    )


def concat_text_by_dialog(rows):
    texts = defaultdict(list)
    for dialog_id, _, pos, _, _, text in rows:
        texts[dialog_id].append((pos, text or ""))
    return {
        dialog_id: " ".join(text for _, text in sorted(dialog_messages))
        for dialog_id, dialog_messages in texts.items()
    }


def test_documents_preserve_all_messages_in_order(spark, odd_dialogs, any_group_size):
    concatenated_df = documents.concatenate_messages(
        messages.normalize(create_input_df(spark, "dialog_messages", odd_dialogs))
    )
    assert_same_rows(
        concatenated_df.select("dialog_id", "text_concat"),
        concat_text_by_dialog(odd_dialogs).items(),
    )


@pytest.mark.parametrize("ngram_range", [(1, 1), (1, 2), (2, 5)])
def test_term_counts_match_concatenated_text(
    spark, odd_dialogs, any_group_size, ngram_range, monkeypatch
):
    monkeypatch.setattr(terms, "_TOKENS_PER_STEP", 7)
    normalized_df = messages.normalize(
        create_input_df(spark, "dialog_messages", odd_dialogs)
    )
    counts = Documents.of_speakers(normalized_df, ngram_range=ngram_range).term_counts()
    expected = [
        (dialog_id, term, count)
        for dialog_id, text in concat_text_by_dialog(odd_dialogs).items()
        for term, count in count_terms(text, ngram_range).items()
    ]
    assert_same_rows(
        documents.drop_intercept(counts).select("dialog_id", "term", "term_count"),
        expected,
    )


def test_messages_with_invalid_participants_are_quarantined(spark, tmp_path):
    valid_rows = [
        ("d", "test", 0, None, " 1", None),
        ("d", "test", 1, 4, "-1", " None "),
    ]
    invalid_rows = [
        ("d", "test", 2, 0, participant, "hm") for participant in (None, "", "n/a")
    ]
    data = append_input_files(tmp_path, dialog_messages=valid_rows + invalid_rows)
    output_dir = str(tmp_path / "out")
    assert_same_rows(
        preparation.normalize_messages(spark, data, output_dir, null_text="None"),
        [("test", "d", 0, 0, 1, "None"), ("test", "d", 1, 4, -1, " None ")],
    )
    assert_same_rows(
        ParquetTableStore(spark, output_dir).read("quarantined_messages"), invalid_rows
    )


def make_corpus(spark, texts):
    df = create_local_dataframe(spark, enumerate(texts), "doc int, text string")
    return Documents(("doc", "copies"), (1, 2), df.withColumn("copies", lit(1)))


def fit(corpus, **settings):
    return vocabulary.fit_vocabularies(
        corpus.term_counts(), [("copies", Features(**settings))]
    )[0]


def test_tfidf_matches_hand_computed_values(spark):
    corpus = make_corpus(spark, ["Red fox, red fox", "red a fox", "RED hen", ""])
    vocab = fit(corpus)
    rare_idf = math.log(5 / 3) + 1
    common_idf = math.log(5 / 4) + 1
    assert_same_rows(
        vocab,
        [
            ("fox", 0, 2, 3, rare_idf),
            ("red", 1, 3, 4, common_idf),
            ("red fox", 2, 2, 3, rare_idf),
        ],
    )
    norm = math.hypot(rare_idf, rare_idf, common_idf)
    shared_weights = [
        ("fox", rare_idf / norm),
        ("red", common_idf / norm),
        ("red fox", rare_idf / norm),
    ]
    assert_same_rows(
        vocabulary.tfidf_weights(corpus, vocab).select("doc", "term", "weight"),
        [(doc, *entry) for doc in (0, 1) for entry in shared_weights]
        + [(2, "red", 1.0)],
    )


def test_max_features_breaks_ties_by_code_point_order(spark):
    corpus = make_corpus(spark, ["zz zz 𐐨𐐨 ｆｆ яя"] * 2)
    selected_terms = fit(corpus, max_features=3, ngram_range=(1, 1))["term"].to_pylist()
    assert selected_terms == ["zz", "яя", "ｆｆ"]


def test_empty_vocabulary_raises_error(spark):
    with pytest.raises(UntrainableError):
        fit(make_corpus(spark, ["only once", "never again"]))


def test_approximate_vocabulary_is_exact_with_enough_counters(spark, data):
    exact = run_sql(
        data, f"SELECT term, total_count, doc_freq FROM ({preparation_sql.VOCABULARY})"
    )
    assert_same_rows(preparation.vocabulary_approx(spark, data), exact)


def test_approximate_vocabulary_stays_within_error_bound(spark, data):
    corpus = TableCorpus(spark, data)
    num_counters = 2_000
    label_counts = (
        corpus.labels().groupBy(*corpus.keys).agg(F.count("*").alias("copies"))
    )
    counts = Documents.of_speakers(
        corpus.messages("train"), speakers=label_counts
    ).term_counts()
    estimates = collect_sorted_rows(
        vocabulary.approximate_vocabulary(counts, "copies", counters=num_counters)
    )
    exact_stats = {
        term: stats
        for term, *stats in collect_sorted_rows(
            run_sql(data, preparation_sql.TERM_STATISTICS)
        )
    }
    error_bound = sum(total for _, total in exact_stats.values()) / num_counters

    assert any(total < exact_stats[term][1] for term, total, _ in estimates)
    for term, total, doc_freq in estimates:
        assert (
            0 <= exact_stats[term][0] - doc_freq <= error_bound
            and 0 <= exact_stats[term][1] - total <= error_bound
        )
    frequent_terms = {
        term
        for term, (doc_freq, _) in exact_stats.items()
        if doc_freq > error_bound + 2
    }
    assert frequent_terms and frequent_terms <= {term for term, _, _ in estimates}


def test_approximate_vocabulary_finds_frequent_term_evicted_in_one_partition(spark):
    competing_terms = [(f"term{n}", 5, 1) for n in range(3)] * 2
    partitions = [[("echo", 1_000, 1)], [("echo", 1, 1), *competing_terms]]
    schema = "term string, term_count bigint, copies bigint"
    counts = spark.createDataFrame(
        spark.sparkContext.parallelize(partitions, 2).flatMap(list), schema
    )
    estimates = collect_sorted_rows(
        vocabulary.approximate_vocabulary(counts, "copies", counters=3)
    )
    assert ("echo", 1_001, 2) in estimates


@pytest.mark.parametrize("own_limit", [None, 100_000])
def test_arrow_batch_size_is_bounded_for_long_documents(spark, own_limit):
    def get_batch_bytes(bags: pa.Array) -> pa.Array:
        return pa.array([bags.nbytes] * len(bags))

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    text = lit(" ".join(f"word{number}" for number in range(300)))
    messages_df = session.range(600).select(
        "id", lit(0).alias("pos"), text.alias("text")
    )
    bags = Documents.of_speakers(messages_df, ["id"], ["pos"]).counted().whole
    batch_sizes = [
        size
        for (size,) in bags.select(
            arrow_udf(get_batch_bytes, "bigint")("bag")
        ).collect()
    ]
    assert len(batch_sizes) == 600 and max(batch_sizes) < 1.2 * (own_limit or 2 << 20)
