"""Tests for language identification, using synthetic languages with different alphabets."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from botsift.llm import language, queries
from botsift.llm.language import fit_languages, identify_languages
from botsift.session import create_local_dataframe
from tests.llm.support import generate_text, words
from tests.support import read_sample_table

LABELLED_SCHEMA = "lang string, text string"
NORTH = "aeknrst"
SOUTH = "aeilmop"
SOUTH_IN_CYRILLIC = "аеилмоп"
FOREIGN = "αβγδεζη"


@pytest.fixture(scope="module")
def model(spark):
    rows = [("north", generate_text(10 + 3 * seed, seed, NORTH)) for seed in range(60)]
    rows += [("south", generate_text(10 + 3 * seed, seed, SOUTH)) for seed in range(60)]
    rows += [
        ("south", generate_text(10 + 9 * seed, seed, SOUTH_IN_CYRILLIC))
        for seed in range(20)
    ]
    mislabelled = [
        ("south", generate_text(100, 100 + seed, NORTH)) for seed in range(8)
    ]
    invalid = [
        (None, generate_text(50, 1, FOREIGN)),
        ("digits", "123"),
        ("north", None),
        ("north", ""),
    ]
    return fit_languages(
        create_local_dataframe(
            spark, rows + rows[:5] + mislabelled + invalid, LABELLED_SCHEMA
        )
    )


@pytest.fixture
def examples(monkeypatch):
    """Record the number of training examples used for each language."""
    counts = Counter()
    original_assemble = language._assemble

    def spy_assemble(clusters, idf):
        for cluster in clusters:
            counts[cluster.lang] += cluster.members
        return original_assemble(clusters, idf)

    monkeypatch.setattr(language, "_assemble", spy_assemble)
    return counts


def test_languages_have_multiple_unit_norm_centroids(model):
    assert set(model.languages) == {"north", "south"}
    assert model.languages.count("south") > 1
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_handles_known_languages_unknown_languages_and_edge_cases(spark, model):
    expected = [
        (generate_text(80, 901, NORTH).upper(), "north", False),
        (generate_text(2, 902, NORTH), "north", False),
        (generate_text(80, 903, SOUTH), "south", False),
        (generate_text(80, 903, SOUTH), "south", False),
        (generate_text(80, 904, SOUTH_IN_CYRILLIC), "south", False),
        (
            f"{generate_text(300, 905, SOUTH)} {generate_text(200_000, 906, NORTH)}",
            "north",
            False,
        ),
        (None, "und", True),
        ("", "und", True),
        ("12 + 3_4 ½ 😀 ́", "und", True),
    ]
    texts = [text for text, _, _ in expected] + [generate_text(80, 907, FOREIGN)]
    docs_df = create_local_dataframe(
        spark, list(enumerate(texts)), "row int, text string"
    )
    predictions_df = identify_languages(
        docs_df.withColumns({"Score": lit(7), "answer": lit(1)}), model
    )
    assert predictions_df.columns == [
        "row",
        "text",
        "answer",
        "lang_pred",
        "score",
        "rejected",
    ]
    *rows, foreign_row = sorted(predictions_df.collect())
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        case[1:] for case in expected
    ]
    assert all((0 < row.score <= 1) == (row.lang_pred != "und") for row in rows)
    assert foreign_row.rejected and foreign_row.lang_pred in model.languages


def test_duplicate_and_invalid_rows_do_not_count_towards_sample_limit(spark, examples):
    rows = [("north", generate_text(30, seed, NORTH)) for seed in range(400)]
    rows += [("south", generate_text(30, seed, SOUTH)) for seed in range(30)]
    docs_df = create_local_dataframe(spark, rows, LABELLED_SCHEMA)
    noise_texts = array(lit(rows[-1][1]), lit(None), lit(""), col("id").cast("string"))
    noise_df = spark.range(200_000).select(
        lit("south"), noise_texts[(col("id") % 4).cast("int")]
    )
    model = fit_languages(docs_df.union(noise_df), examples_per_language=50)
    assert examples == {"north": 50, "south": 30}
    predictions = identify_languages(docs_df, model).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)


@pytest.mark.parametrize(
    ("copies_per_text", "sample", "copied_from"), [(24, 2_000, "es"), (400, 100, "de")]
)
def test_training_is_robust_to_near_duplicates(
    spark, data, examples, copies_per_text, sample, copied_from
):
    docs = read_sample_table(data, "documents").to_pylist()
    rows = [
        (doc["lang"], doc["text"])
        for doc in docs
        if len((doc["text"] or "").split()) >= 60
    ]
    spanish_rows = [row for row in rows if row[0] == "es"]
    original = next(text for lang, text in rows if lang == copied_from).split()[:60]
    # Generate synthetic near-duplicates, each with one word replaced.
    near_duplicates = [
        ("es", " ".join([*original[: i % 60], word, *original[i % 60 + 1 :]]))
        for i, word in enumerate(words(copies_per_text * len(spanish_rows), 1))
    ]
    model = fit_languages(
        create_local_dataframe(spark, rows + near_duplicates, LABELLED_SCHEMA),
        examples_per_language=sample,
    )
    predictions = identify_languages(
        create_local_dataframe(spark, spanish_rows, LABELLED_SCHEMA), model
    ).collect()
    outcomes = Counter((row.lang_pred, row.rejected) for row in predictions)
    assert outcomes == {("es", False): len(spanish_rows)}
    assert examples["es"] == min(sample, len(set(spanish_rows + near_duplicates)))


def test_chunked_ngram_counts_match_unchunked(monkeypatch):
    text = generate_text(500, 1)
    expected = language._count_ngrams(text, 16)
    monkeypatch.setattr(language, "_CHARS_AT_A_TIME", 97)
    assert all(map(np.array_equal, language._count_ngrams(text, 16), expected))


def test_chunked_minhash_sketch_matches_unchunked(monkeypatch):
    text = generate_text(500, 1)
    expected = language._minhash_sketch(text)
    monkeypatch.setattr(language, "_CHARS_AT_A_TIME", 97)
    assert np.array_equal(language._minhash_sketch(text), expected)


def test_breaks_language_ties_alphabetically(spark):
    docs_df = create_local_dataframe(
        spark, [("b", "same words"), ("a", "same words")], LABELLED_SCHEMA
    )
    predictions_df = identify_languages(docs_df, fit_languages(docs_df))
    assert {row.lang_pred for row in predictions_df.collect()} == {"a"}


def test_empty_model_predicts_undetermined_without_rejecting(spark):
    docs_df = create_local_dataframe(spark, [(None, "some words")], LABELLED_SCHEMA)
    model = fit_languages(docs_df.limit(0))
    assert identify_languages(docs_df, model).first()[2:] == ("und", 0.0, False)
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, data):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_sample_table(data, "documents").to_pylist()
    }
    rows = queries.document_languages(spark, data).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.2 < len(held_out) / len(rows) < 0.3
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.02
