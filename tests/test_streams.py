"""Check that streaming results are independent of batching, input order, failures and restarts."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from botsift.errors import ModelUnavailableError
from botsift.plans import analysis_sql, traffic_sql
from botsift.schemas import DATASET_FILES, TABLES
from botsift.streaming import (
    answers,
    arrivals,
    bundles,
    conversations,
    final_results_sql,
    statistics,
)
from botsift.streaming.running import StreamOptions
from botsift.streaming.state import split_batch, union_with_state
from tests import file_readers as plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    body,
    append_input_files,
    collect_sorted_rows,
    run_sql,
    read_sample_table,
    fail_after_write,
    make_uuid,
)

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)
REQUESTS_TABLE = "incoming_messages"

# Stream -> (source table, reference SQL, table after whose write a failure is injected).
STREAMS = {
    answers.stream_text_scores: (REQUESTS_TABLE, final_results_sql.TEXT_SCORES, None),
    answers.stream_predictions: (REQUESTS_TABLE, traffic_sql.PREDICTIONS, None),
    conversations.stream_message_log: (
        REQUESTS_TABLE,
        final_results_sql.FULL_MESSAGE_LOG,
        "message_log",
    ),
    conversations.stream_context_score: (
        REQUESTS_TABLE,
        final_results_sql.LIVE_SCORES,
        "message_log",
    ),
    statistics.stream_hourly_bot_rate: (
        REQUESTS_TABLE,
        final_results_sql.HOURLY_BOT_RATE,
        "hours",
    ),
    statistics.stream_dialog_stats: (
        "dialog_messages",
        analysis_sql.DIALOG_STATS,
        "dialog_totals",
    ),
    statistics.stream_best_runs: (
        "run_metrics",
        final_results_sql.BEST_RUNS,
        "run_losses",
    ),
}


def prepare_static_tables(data_dir: str, source_table: str, target_dir: Path) -> str:
    """Create an input directory with every sample table except the streaming source."""
    return append_input_files(
        target_dir,
        **{
            name: read_sample_table(data_dir, name)
            for name in TABLES
            if name != source_table
        },
    )


def shuffle_and_split(data_dir: str, source_table: str):
    table = read_sample_table(data_dir, source_table)
    shuffled_indices = np.random.default_rng(7).permutation(table.num_rows)
    return [table.take(indices) for indices in np.array_split(shuffled_indices, 3)]


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_handles_out_of_order_input_and_restarts(
    spark, small_data, tmp_path, monkeypatch, stream
):
    source_table, reference_sql, fail_after_table = STREAMS[stream]
    data_dir = prepare_static_tables(small_data, source_table, tmp_path / "data")

    def run_stream():
        return stream(spark, data_dir, f"{tmp_path}/out", options=ONE_FILE_PER_BATCH)

    first_batch, *remaining_batches = shuffle_and_split(small_data, source_table)
    append_input_files(data_dir, **{source_table: first_batch})
    run_stream()
    for batch in remaining_batches:
        append_input_files(data_dir, **{source_table: batch})
    if fail_after_table:
        fail_after_write(monkeypatch, fail_after_table, run_stream)
    assert_matches_sql(run_stream(), small_data, reference_sql)
    assert_matches_sql(run_stream(), small_data, reference_sql)


def test_bundle_ingestion_is_atomic(spark, data, tmp_path, monkeypatch):
    def run_stream():
        return bundles.stream_bundle_ingest(
            spark, input_dir, output_dir, ONE_FILE_PER_BATCH
        )

    first_batch, *remaining_batches = shuffle_and_split(data, "dataset_files")
    input_dir = append_input_files(tmp_path / "inbox", dataset_files=first_batch)
    output_dir = f"{tmp_path}/out"
    committed_row_count = sum(row.train_rows for row in run_stream().collect())
    for batch in remaining_batches:
        append_input_files(input_dir, dataset_files=batch)
    fail_after_write(monkeypatch, "train", run_stream)
    assert (
        bundles.read_ingested(spark, output_dir, "train").count() == committed_row_count
    )

    expected = []
    for path, content in plain.read_matching_files(data, "bundles/*.zip").items():
        status, tables = plain.parse_bundle(content)
        expected.append(
            (path, status, *[len(tables.get(name, [])) for name in DATASET_FILES])
        )
    assert_same_rows(run_stream(), expected)


def test_bundles_can_be_ingested_from_raw_files(spark, small_data, tmp_path):
    (tmp_path / "bundles").mkdir()
    for path, content in plain.read_matching_files(small_data, "bundles/*.zip").items():
        (tmp_path / path).write_bytes(content)
    expected_df = bundles.stream_bundle_ingest(spark, small_data)
    assert_same_rows(bundles.stream_bundle_ingest(spark, str(tmp_path)), expected_df)


def test_invalid_requests_are_quarantined(spark, small_data, tmp_path):
    expected = run_sql(
        small_data,
        f"SELECT request_no, received_at, body, reason FROM ({traffic_sql.VALIDATED_REQUESTS}) "
        "WHERE reason IS NOT NULL",
    )
    answers.stream_predictions(spark, small_data, str(tmp_path))
    assert_same_rows(answers.read_rejected(spark, str(tmp_path)), expected)
    conversations.stream_message_log(spark, small_data, str(tmp_path))
    assert_same_rows(arrivals.rejected_requests(spark, str(tmp_path)).read(), expected)


def test_corpus_summary_is_refreshed(spark, small_data, tmp_path):
    data_dir = prepare_static_tables(small_data, "dialog_messages", tmp_path / "data")
    for batch in shuffle_and_split(small_data, "dialog_messages"):
        append_input_files(data_dir, dialog_messages=batch)
    statistics.stream_dialog_stats(spark, data_dir, str(tmp_path), ONE_FILE_PER_BATCH)
    summary_df = statistics.get_summary_table(spark, str(tmp_path)).read()
    assert_matches_sql(summary_df, small_data, analysis_sql.CORPUS_SUMMARY)


def test_labels_are_read_once_and_reloaded_on_restart_if_changed(
    spark, tmp_path, monkeypatch
):
    writes_from_labels = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        if any("/train_labels" in file for file in writer._df.inputFiles()):
            writes_from_labels.append(path)
        original_write(writer, path, **options)

    def run_dialog_stats():
        stats_df = statistics.stream_dialog_stats(
            spark, data_dir, f"{tmp_path}/out", ONE_FILE_PER_BATCH
        )
        return stats_df.select("num_messages", "has_bot")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    # Synthetic dialog: initially only one participant has a label, and that label is duplicated.
    message_rows = [("d", "train", 0, 0, "0", "hi"), ("d", "train", 1, 1, "1", "hello")]
    data_dir = append_input_files(
        tmp_path, dialog_messages=message_rows, train_labels=[("d", 0, 0, 1, 1.0)] * 2
    )
    append_input_files(data_dir, dialog_messages=message_rows)
    assert_same_rows(run_dialog_stats(), [(4, 0)])
    assert_same_rows(run_dialog_stats(), [(4, 0)])
    assert len(writes_from_labels) == 1
    append_input_files(
        data_dir, dialog_messages=message_rows, train_labels=[("d", 1, 1, 1, 1.0)]
    )
    assert_same_rows(run_dialog_stats(), [(7, 1)])


def test_only_gateway_falls_back_when_model_is_unavailable(spark, tmp_path):
    # A synthetic request and its retry.
    data_dir = append_input_files(
        tmp_path,
        incoming_messages=[
            (1, make_timestamp(0), body(1)),
            (2, make_timestamp(1), body(1)),
        ],
    )
    with pytest.raises(ModelUnavailableError):
        answers.stream_text_scores(spark, data_dir)
    predictions = answers.stream_predictions(spark, data_dir).collect()
    assert Counter((row.is_bot_probability, row.scored) for row in predictions) == {
        (0.0, False): 2
    }
    assert predictions[0].id != predictions[1].id


def test_deduplication_keeps_earliest_request_even_if_it_arrives_late(
    spark, small_data, tmp_path
):
    data_dir = prepare_static_tables(small_data, REQUESTS_TABLE, tmp_path / "data")
    output_dir = f"{tmp_path}/out"
    # Two synthetic requests with the same message ID but different participants.
    for request_no, participant in ((9, 0), (4, 1)):
        append_input_files(
            data_dir,
            incoming_messages=[
                (request_no, make_timestamp(0), body(1, participant=participant))
            ],
        )
        scores = collect_sorted_rows(
            conversations.stream_context_score(spark, data_dir, output_dir)
        )
        assert [row[:3] for row in scores] == [(make_uuid(1), participant, 1)]


def test_running_stream_creates_message_log_and_processes_new_files(spark, tmp_path):
    data_dir = append_input_files(tmp_path, incoming_messages=[])
    output_dir = f"{tmp_path}/out"
    options = StreamOptions("100 milliseconds")
    message_log = conversations.open_log(spark, output_dir)
    query = conversations.start_message_log(
        options.read(spark, data_dir, REQUESTS_TABLE), message_log, output_dir, options
    )
    try:
        for request_no in (1, 2):
            append_input_files(
                data_dir,
                incoming_messages=[
                    (request_no, make_timestamp(0), body(request_no)),
                    (9, make_timestamp(1), body(1)),
                ],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        message_log.read().select("id", "request_no"),
        [(make_uuid(1), 1), (make_uuid(2), 2)],
    )


def test_batch_rows_stay_evenly_partitioned_with_many_state_partitions(spark):
    batch_df = union_with_state(spark.range(0, 400, 1, 4), spark.range(0, 64, 1, 64))
    records_df, state_df = split_batch(spark, batch_df)
    rows_per_file = Counter(
        path for (path,) in records_df.selectExpr("input_file_name()").collect()
    )
    assert list(rows_per_file.values()) == [100] * 4
    assert state_df.count() == 64
