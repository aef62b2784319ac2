"""Tests for the message log and approximate traffic reports, using synthetic requests."""

from collections import defaultdict
from datetime import UTC

import pytest

from botsift.plans import traffic, traffic_sql
from botsift.session import create_local_dataframe
from botsift.sources.message_log import open_log
from botsift.sources.tables import ParquetTableStore
from tests.support import (
    assert_same_rows,
    make_timestamp,
    body,
    append_input_files,
    collect_sorted_rows,
    run_sql,
    make_uuid,
)


@pytest.fixture
def service(tmp_path):
    payloads = [
        body(1, "old"),
        body(1, "edited"),
        body(2),
        body(2),
        body(2, participant=1),
        "{",
        None,
    ]
    return append_input_files(
        tmp_path,
        message_log=[
            (make_uuid(1), "old", make_uuid(1), 0, make_timestamp(0)),
            (make_uuid(0), "b", make_uuid(2), 0, make_timestamp(0)),
        ],
        incoming_messages=[
            (n, make_timestamp(100 - n), payload) for n, payload in enumerate(payloads)
        ][::-1],
    )


def test_merge_reports_outcome_for_every_request(spark, service, tmp_path):
    output_dir = f"{tmp_path}/out"
    first_merge = (
        traffic.message_log_merge(spark, service, output_dir)
        .orderBy("request_no")
        .toArrow()
    )
    expected_outcomes = [
        "repeat",
        "conflict",
        "inserted",
        "repeat",
        "conflict",
        "invalid",
        "invalid",
    ]
    assert first_merge["outcome"].to_pylist() == expected_outcomes
    assert (
        first_merge["created_at"].to_pylist()
        == [make_timestamp(0)] * 2 + [make_timestamp(98)] * 3 + [None] * 2
    )
    assert (
        traffic.message_log_merge(spark, service, output_dir)
        .filter("outcome = 'inserted'")
        .isEmpty()
    )
    assert open_log(spark, output_dir).read().count() == 3


def test_rejected_requests_are_quarantined_with_their_bodies(spark, service, tmp_path):
    traffic.validate_messages(spark, service, f"{tmp_path}/out")
    assert_same_rows(
        ParquetTableStore(spark, f"{tmp_path}/out").read("rejected_requests"),
        [(5, make_timestamp(95), "{", "json"), (6, make_timestamp(94), None, "json")],
    )


def test_dialog_history_filters_by_dialog_id(spark, service):
    dialog_ids = [make_uuid(2), "unknown"]
    dialog_ids_df = create_local_dataframe(
        spark, [(dialog_id,) for dialog_id in dialog_ids], "dialog_id string"
    )
    for dialog_filter in (dialog_ids, dialog_ids_df):
        assert_same_rows(
            traffic.dialog_history(spark, service, dialog_filter),
            [(make_uuid(2), 1, 0, "b")],
        )


def test_predictions_without_a_model_are_marked_unscored(spark, service):
    predictions_df = traffic.prediction_records(spark, service)
    assert_same_rows(
        predictions_df.select("is_bot_probability", "scored"), [(0.0, False)] * 5
    )


@pytest.fixture(scope="module")
def days(data):
    messages_by_day = defaultdict(list)
    for message in run_sql(data, traffic_sql.SCORED_LOG).to_pylist():
        messages_by_day[message["created_at"].astimezone(UTC).date()].append(message)
    return dict(sorted(messages_by_day.items()))


def test_approx_distinct_counts_are_within_tolerance(spark, data, days):
    estimates = {
        day: counts
        for day, *counts in collect_sorted_rows(
            traffic.traffic_distinct_approx(spark, data)
        )
    }
    assert set(estimates) == set(days)
    cumulative_texts = set()
    for day, messages in days.items():
        dialog_ids, texts = (
            {message[column] for message in messages}
            for column in ("dialog_id", "text")
        )
        cumulative_texts |= texts
        assert estimates[day][0] == len(messages)
        assert estimates[day][1:] == pytest.approx(
            [len(dialog_ids), len(texts), len(cumulative_texts)], rel=0.03
        )


def test_approx_score_percentiles_are_within_rank_tolerance(spark, data, days):
    quantile_rows = collect_sorted_rows(traffic.score_quantiles_approx(spark, data))
    assert len(quantile_rows) == 4 * len(days)
    for day, percentile, num_scores, estimate in quantile_rows:
        scores = sorted(message["p"] for message in days[day])
        ranks = [
            rank
            for rank, score in enumerate(scores, start=1)
            if abs(score - estimate) < 1e-9
        ]
        assert num_scores == len(scores)
        assert (
            min(abs(rank - num_scores * percentile / 100) for rank in ranks)
            <= 0.001 * num_scores + 1
        )
