"""Tests for serving startup, restarts and recovery, using synthetic requests and models."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from botsift import settings
from botsift.errors import ModelUnavailableError
from botsift.models.serving import register_model, set_alias
from botsift.models.store import WEIGHTS_SCHEMA, model_from_weights, save_model
from botsift.plans import registry, traffic
from botsift.schemas import PROBABILITY_COL
from botsift.session import create_local_dataframe
from botsift.sources.tracking import TrackingStore
from botsift.streaming import answers, conversations, statistics
from botsift.streaming.running import StreamOptions
from botsift.streaming.starts import ServingConfig, get_startup_log_table
from tests.support import (
    assert_same_rows,
    make_timestamp,
    body,
    append_input_files,
    compute_reference_probability,
    fail_after_write,
    make_uuid,
)

WEIGHTS = {
    1: {"hello": (1.0, 2.0), "there": (2.0, -0.5), "there hello": (3.0, 1.0)},
    2: {"hello": (1.0, -1.0), "again": (1.0, 3.0)},
}
WEIGHT_ROWS = [
    (f"v{v}", term, *pair)
    for v, terms in WEIGHTS.items()
    for term, pair in terms.items()
]
VERSIONS = [
    ("model", version, None, "None", f"v{version}", make_timestamp(0))
    for version in WEIGHTS
]


def make_request_row(request_no, message_no=None, **fields):
    return (
        request_no,
        make_timestamp(request_no),
        body(message_no or request_no, **fields),
    )


def create_serving_data(data_dir, **tables):
    """Create an input directory with model version 1 as the champion."""
    model_tables = {"model_versions": VERSIONS, "model_weights": WEIGHT_ROWS}
    return append_input_files(
        data_dir, **model_tables, model_aliases=[("model", "champion", 1)], **tables
    )


@pytest.mark.parametrize("damage", ["missing", "empty", "corrupt"])
def test_invalid_weights_fail_only_text_scoring(spark, tmp_path, damage):
    weights_df = create_local_dataframe(spark, [("hello", 1.0, 1.0)], WEIGHTS_SCHEMA)
    save_model(spark, model_from_weights(weights_df), f"{tmp_path}/sound")
    spark.read.parquet(f"{tmp_path}/sound/settings").write.parquet(
        f"{tmp_path}/broken/settings"
    )
    if damage != "missing":
        weights_df.limit(0).write.parquet(f"{tmp_path}/broken/weights")
    if damage == "corrupt":
        # Deliberately not a Parquet file.
        Path(tmp_path, "broken/weights/part-1.parquet").write_text("garbage " * 9)
    data_dir = append_input_files(tmp_path, incoming_messages=[make_request_row(1)])
    store_dir = f"{tmp_path}/store"
    register_model(
        TrackingStore(spark, folder=store_dir), "model", f"{tmp_path}/broken"
    )

    for gateway in (answers.stream_predictions, traffic.prediction_records):
        predictions_df = gateway(spark, data_dir, store=store_dir)
        assert predictions_df.select(PROBABILITY_COL, "scored").collect() == [
            (0, False)
        ]
    assert registry.load_serving_model(spark, data_dir, store_dir).first()[-2:] == (
        None,
        None,
    )
    with pytest.raises(ModelUnavailableError, match="weights"):
        answers.stream_text_scores(spark, data_dir, store=store_dir)


def test_first_startup_pins_version_until_champion_changes(spark, tmp_path):
    data_dir = append_input_files(tmp_path, model_versions=VERSIONS[:1])
    output_dir = f"{tmp_path}/out"
    append_input_files(data_dir, incoming_messages=[make_request_row(1)])
    answers.stream_predictions(spark, data_dir, output_dir)
    tracking_store = TrackingStore(spark, data_dir, f"{output_dir}/store")
    append_input_files(
        data_dir,
        model_versions=VERSIONS[1:],
        model_weights=WEIGHT_ROWS,
        incoming_messages=[make_request_row(2)],
    )
    answers.stream_predictions(spark, data_dir, output_dir)
    set_alias(tracking_store, "model", "champion", 2)
    append_input_files(data_dir, incoming_messages=[make_request_row(3)])
    answers.stream_predictions(spark, data_dir, output_dir)

    v1_score, v2_score = (
        compute_reference_probability("hello there", WEIGHTS[version])
        for version in (1, 2)
    )
    responses_df = answers.read_responses(spark, output_dir).select(
        "request_no", "version", "scored", PROBABILITY_COL
    )
    assert_same_rows(
        responses_df,
        [(1, 1, False, 0.0), (2, 1, True, v1_score), (3, 2, True, v2_score)],
    )
    startups = (
        get_startup_log_table(spark, output_dir).read().orderBy("started_at").collect()
    )
    assert [(row.chosen_by, bool(row.failure)) for row in startups] == [
        ("latest", True),
        ("champion", False),
        ("champion", False),
    ]


def test_champion_assignment_can_be_disabled(spark, tmp_path):
    tracking_store = TrackingStore(
        spark, append_input_files(tmp_path, model_versions=VERSIONS)
    )
    serving_model = ServingConfig(set_champion=False).start(
        tracking_store, f"{tmp_path}/out", fallback=True
    )
    assert serving_model.version == 2 and tracking_store.aliases.read().isEmpty()


def test_streams_score_with_a_model_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(settings, "MAX_BROADCAST_TERMS", 1)
    data_dir = create_serving_data(
        tmp_path, incoming_messages=[make_request_row(1), (2, make_timestamp(2), "{")]
    )
    expected = [(compute_reference_probability("hello there", WEIGHTS[1]),)]
    for stream in (
        answers.stream_text_scores,
        answers.stream_predictions,
        conversations.stream_context_score,
    ):
        assert_same_rows(stream(spark, data_dir).select(PROBABILITY_COL), expected)
    assert_same_rows(
        statistics.stream_hourly_bot_rate(spark, data_dir).select("mean_probability"),
        expected,
    )


def test_dialog_gateway_handles_retries_failure_and_model_update(
    spark, tmp_path, monkeypatch
):
    history = [(make_uuid(90), "hello there", make_uuid(1), 0, make_timestamp(500))]
    data_dir = create_serving_data(tmp_path, message_log=history)
    output_dir = f"{tmp_path}/out"

    def run_gateway(*requests):
        return conversations.stream_dialog_gateway(
            spark, append_input_files(data_dir, incoming_messages=requests), output_dir
        )

    run_gateway(
        make_request_row(1, text="hello again there"),
        make_request_row(2, 90, participant=1),
        (3, make_timestamp(0), "[]"),
    )
    late_and_retried_requests = (
        4,
        make_timestamp(-9),
        body(4, "Hello!"),
    ), make_request_row(5, 1, text="changed")
    fail_after_write(
        monkeypatch, "digests", lambda: run_gateway(*late_and_retried_requests)
    )
    run_gateway()
    set_alias(
        TrackingStore(spark, data_dir, f"{output_dir}/store"), "model", "champion", 2
    )
    responses_df = run_gateway(make_request_row(6, text="again"))

    context_text = "hello there hello again there"
    assert_same_rows(
        responses_df.select(
            "request_no", "message_id", "stored", "num_messages", PROBABILITY_COL
        ),
        [
            (
                1,
                make_uuid(1),
                True,
                2,
                compute_reference_probability(context_text, WEIGHTS[1]),
            ),
            (2, make_uuid(90), False, 0, 0.5),
            (
                4,
                make_uuid(4),
                True,
                3,
                compute_reference_probability(f"{context_text} hello", WEIGHTS[1]),
            ),
            (
                5,
                make_uuid(1),
                False,
                3,
                compute_reference_probability(f"{context_text} hello", WEIGHTS[1]),
            ),
            (
                6,
                make_uuid(6),
                True,
                4,
                compute_reference_probability(
                    f"{context_text} hello again", WEIGHTS[2]
                ),
            ),
        ],
    )
    assert conversations.open_log(spark, output_dir).read().count() == 4
    assert (
        conversations.get_gateway_predictions_table(spark, output_dir)
        .read()
        .select("id")
        .distinct()
        .count()
        == 5
    )


def test_dialog_gateway_stores_and_counts_messages_without_a_model(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path, incoming_messages=[make_request_row(1), make_request_row(2)]
    )
    responses_df = conversations.stream_dialog_gateway(spark, data_dir)
    assert_same_rows(
        [row[4:] for row in responses_df.collect()],
        [(True, n, 0.0, False) for n in (1, 2)],
    )


def test_stream_deduplicates_against_backfilled_messages(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path / "live", incoming_messages=[make_request_row(1)]
    )
    output_dir = f"{tmp_path}/out"
    conversations.stream_message_log(spark, data_dir, output_dir)
    backfill_dir = append_input_files(
        tmp_path / "missed", incoming_messages=[make_request_row(2, text="back-filled")]
    )
    traffic.message_log_merge(spark, backfill_dir, output_dir)
    append_input_files(
        data_dir, incoming_messages=[make_request_row(3, 2, text="retried")]
    )
    texts_df = conversations.stream_message_log(spark, data_dir, output_dir).select(
        "text"
    )
    assert_same_rows(texts_df, [("hello there",), ("back-filled",)])


def test_batch_io_stays_bounded_as_dialog_grows(spark, tmp_path, monkeypatch):
    history = [
        (make_uuid(900 + n), "hello there", make_uuid(n), 0, make_timestamp(-1))
        for n in range(50)
    ]
    data_dir = create_serving_data(tmp_path, message_log=history)
    output_dir = f"{tmp_path}/out"
    append_input_files(data_dir, incoming_messages=[make_request_row(1)])
    conversations.stream_context_score(spark, data_dir, output_dir)

    input_files = set()
    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        input_files.update(writer._df.inputFiles())
        original_write(writer, path, **options)
        written_row_counts.append(pq.read_table(re.sub("^file:", "", path)).num_rows)

    for request_no in range(2, 6):
        append_input_files(data_dir, incoming_messages=[make_request_row(request_no)])
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_spy)
        options = StreamOptions(files_per_batch=1)
        scores_df = conversations.stream_context_score(
            spark, data_dir, output_dir, options=options
        )
    assert max(written_row_counts) <= 3 and not any(
        "/message_log" in path for path in input_files
    )
    expected = compute_reference_probability("hello there " * 6, WEIGHTS[1])
    assert_same_rows(scores_df.select("num_messages", PROBABILITY_COL), [(6, expected)])
