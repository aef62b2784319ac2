"""Test scoring of texts, documents and conversations. All chat texts and weights are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pytest

from botsift import settings
from botsift.errors import ModelUnavailableError
from botsift.functions.sparse import SparseRows
from botsift.models.classifier import Classifier
from botsift.models.kernel import RadialKernel
from botsift.models.store import (
    WEIGHTS_SCHEMA,
    load_model,
    model_from_weights,
    save_model,
)
from botsift.operators import contexts, monitoring, scoring
from botsift.plans import evaluation, evaluation_sql
from botsift.schemas import LOG_ORDER, PROBABILITY_COL
from botsift.session import create_local_dataframe, union_all
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    create_input_df,
    compute_reference_probability,
)

WEIGHTS = {
    "(intercept)": (0.0, -0.3),
    "hello": (1.5, 0.8),
    "мир": (2.0, -1.1),
    "hello мир": (3.0, 2.0),
    "мир hello hello": (4.0, -0.7),
    "weightless": (0.0, 5.0),
}
TEXTS = [
    "",
    "?",
    "HELLO",
    "hello, Мир!",
    "мир",
    "a b",
    "unknown words",
    "weightless",
    "hello " * 50,
]


def make_model(spark, weights, ngram_range=(1, 3)):
    rows = [(term, *term_weights) for term, term_weights in weights.items()]
    return model_from_weights(
        create_local_dataframe(spark, rows, WEIGHTS_SCHEMA), ngram_range
    )


@pytest.fixture(params=["in memory", "too large to broadcast"])
def model(spark, request, monkeypatch):
    if request.param != "in memory":
        monkeypatch.setattr(settings, "MAX_BROADCAST_TERMS", 2)
    loaded_model = make_model(spark, WEIGHTS)
    assert isinstance(loaded_model, Classifier) == (request.param == "in memory")
    return loaded_model


def expected_probability(text):
    return compute_reference_probability(text or "", WEIGHTS, (1, 3))


@pytest.fixture(scope="module")
def log():
    rng = random.Random(6)
    return [
        (f"m{n:03}", rng.choice(TEXTS), "d", int(n > 57), make_timestamp(n // 3))
        for n in range(60)
    ]


def test_texts_are_scored_independently(spark, model):
    texts = [*TEXTS, None, *TEXTS]
    texts_df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    assert_same_rows(
        scoring.score_texts(texts_df, model),
        [(text, expected_probability(text)) for text in texts],
    )


def test_documents_are_scored_on_concatenated_messages(
    spark, model, log, any_group_size
):
    scored_df = scoring.score_documents(
        create_input_df(spark, "message_log", log[::-1]), model, order=LOG_ORDER
    )
    texts = [row[1] for row in log]
    assert_same_rows(
        scored_df,
        [
            ("d", 0, 58, expected_probability(" ".join(texts[:58]))),
            ("d", 1, 2, expected_probability(" ".join(texts[58:]))),
        ],
    )


def test_context_scores_match_rescoring_each_prefix(spark, model, log, any_group_size):
    def build_prefix_text(end):
        return " ".join(row[1] for row in log[: end + 1] if row[3] == log[end][3])

    scored_df = contexts.score_contexts(
        create_input_df(spark, "message_log", log[::-1]), model
    )
    assert_same_rows(
        scored_df.select("id", PROBABILITY_COL),
        [
            (row[0], expected_probability(build_prefix_text(n)))
            for n, row in enumerate(log)
        ],
    )


@pytest.fixture
def kernel_model(spark):
    linear_model = make_model(spark, WEIGHTS)
    landmarks = SparseRows(
        2, np.array([0, 0, 1]), np.array([0, 1, 3]), np.array([0.6, 0.8, 1.0])
    )
    return replace(
        linear_model,
        kernel=RadialKernel(0.9, landmarks),
        kernel_coef=np.array([0.2, 3, -2]),
    )


def test_kernel_context_scores_match_rescoring_each_prefix(
    spark, kernel_model, log, any_group_size
):
    prefixes = [
        (
            row[0],
            " ".join(
                prefix_row[1]
                for prefix_row in log[: end + 1]
                if prefix_row[3] == row[3]
            ),
        )
        for end, row in enumerate(log)
    ]
    prefixes_df = create_local_dataframe(spark, prefixes, "id string, text string")
    scored_df = contexts.score_contexts(
        create_input_df(spark, "message_log", log[::-1]), kernel_model
    )
    rescored_df = scoring.score_texts(prefixes_df, kernel_model)
    assert_same_rows(scored_df.select("id", PROBABILITY_COL), rescored_df.drop("text"))


@pytest.mark.parametrize("kind", ["linear", "kernel"])
def test_incremental_scoring_from_digests_matches_full_recompute(
    spark, kernel_model, log, kind
):
    model = kernel_model if kind == "kernel" else replace(kernel_model, kernel=None)
    batches = log[:20], log[20:22], log[22:]
    first_df, second_df, remaining_df = (
        create_input_df(spark, "message_log", batch) for batch in batches
    )
    digests_df = contexts.digest_contexts(first_df, model)
    digests_df = contexts.digest_contexts(union_all([digests_df, second_df]), model)
    recomputed_df = contexts.score_contexts(
        create_input_df(spark, "message_log", log), model
    )
    incremental_df = contexts.score_contexts(
        union_all([digests_df, remaining_df]), model
    )
    assert_same_rows(incremental_df, recomputed_df.filter("id >= 'm021'"))


def test_reloaded_model_produces_identical_scores(spark, model, tmp_path):
    save_model(spark, model, f"{tmp_path}/model")
    texts_df = create_local_dataframe(spark, [("мир hello hello",)], "text string")
    loaded_model = load_model(spark, f"{tmp_path}/model")
    assert_same_rows(
        scoring.score_texts(texts_df, loaded_model),
        scoring.score_texts(texts_df, model),
        0,
    )
    with pytest.raises(ModelUnavailableError):
        load_model(spark, f"{tmp_path}/absent")


@pytest.mark.parametrize(
    "weights", [{"hello": (1.0, 2.0)}, {"(intercept)": (0.0, 1.0)}]
)
def test_scoring_handles_missing_intercept_or_terms(spark, weights):
    texts_df = create_local_dataframe(spark, [(text,) for text in TEXTS], "text string")
    scored_df = scoring.score_texts(texts_df, make_model(spark, weights))
    assert_same_rows(
        scored_df,
        [(text, compute_reference_probability(text, weights)) for text in TEXTS],
    )


def test_reloaded_model_preserves_kernel_above_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    landmark = SparseRows(1, np.array([0]), np.array([0]), np.array([1.0]))
    kernel_fields = {
        "kernel": RadialKernel(0.5, landmark),
        "kernel_coef": np.array([0.2, 3.0]),
    }
    model = replace(make_model(spark, WEIGHTS), **kernel_fields)
    save_model(spark, model, f"{tmp_path}/model")
    monkeypatch.setattr(settings, "MAX_BROADCAST_TERMS", 2)
    assert settings.Features(max_features=model.num_terms).max_features == 5
    loaded_model = load_model(spark, f"{tmp_path}/model")
    texts_df = create_local_dataframe(spark, [(text,) for text in TEXTS], "text string")
    assert_same_rows(
        scoring.score_texts(texts_df, loaded_model),
        scoring.score_texts(texts_df, model),
        0,
    )


def test_bot_threshold_is_inclusive_and_ties_break_by_lowest_index(spark):
    rows = [(f"m{index}", "", "d", index, make_timestamp(0)) for index in (3, -1, 2)]
    verdicts_df = monitoring.verdicts(
        create_input_df(spark, "message_log", rows), make_model(spark, {"hi": (1, 1)})
    )
    assert_same_rows(verdicts_df, [("d", 3, 3, 3, -1, 0.5)])


def test_weights_above_broadcast_limit_fall_back_to_join(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(settings, "MAX_BROADCAST_TERMS", 100)
    report_df = evaluation.evaluation_report(spark, small_data)
    assert_matches_sql(report_df, small_data, evaluation_sql.EVALUATION_REPORT)
