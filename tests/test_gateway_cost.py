"""Tests that the gateway runs each expensive step once per batch. All chat texts are synthetic."""

import numpy as np
import pyarrow as pa

from botsift.models.classifier import Classifier
from botsift.operators import contexts
from botsift.session import create_local_dataframe
from botsift.streaming import conversations
from tests.support import assert_same_rows, make_timestamp, body, append_input_files


def test_batch_is_tokenized_once_for_responses_and_digests(
    spark, tmp_path, monkeypatch
):
    tokenize_calls = []
    original_tokenize = contexts.tokenize
    monkeypatch.setattr(
        contexts,
        "tokenize",
        lambda text: tokenize_calls.append(text) or original_tokenize(text),
    )
    data = append_input_files(
        tmp_path,
        incoming_messages=[(n, make_timestamp(n), body(min(n, 2))) for n in (1, 2, 3)],
    )
    responses = conversations.stream_dialog_gateway(spark, data)
    expected = [(1, True, 1), (2, True, 2), (3, False, 2)]
    assert_same_rows(responses.select("request_no", "stored", "num_messages"), expected)
    assert len(tokenize_calls) == 1


def test_scoring_avoids_term_level_shuffle(spark):
    model = Classifier(pa.array(["hello"]), np.ones(1), np.ones(1), 0.0)
    messages = create_local_dataframe(
        spark, [(1, 1, "hello"), (1, 2, "hi")], "who int, pos int, text string"
    )
    scores = contexts.score_contexts(messages, model, ["who"], ["pos"])
    assert (
        scores._jdf.queryExecution().executedPlan().toString().count("hashpartitioning")
        <= 2
    )
