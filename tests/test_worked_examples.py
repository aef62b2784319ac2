"""Test reports against hand-computed results on a small dataset with nulls, ties and duplicates.

The champion model scores "beep" as 0.8, "hello" as 0.2 and anything else as 0.5. The challenger's
vocabulary contains only "beep", which it scores as 0.2.
"""

import json
import math
from datetime import date

import pytest

from botsift.errors import BotsiftError
from botsift.plans import (
    analysis,
    evaluation,
    preparation,
    registry,
    scoring,
    sweeps,
    tracking,
    traffic,
)
from botsift.sources.tables import ParquetTableStore
from botsift.streaming import statistics
from tests.support import assert_same_rows, make_timestamp, body, append_input_files

LOG_FOUR = math.log(4)
SETTINGS = {"model_class": "svc", "num_estimates": "1", "consent_threshold": "0.5"}


def make_run_row(run_id, start, end, status=3, stage="active", params=SETTINGS):
    timestamps = make_timestamp(start), None if end is None else make_timestamp(end)
    return (run_id, "7", "trial", None, status, stage, *timestamps, None, params, {})


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("tiny"),
        dialog_messages=[
            ("a", "train", 0, 1, "0", "beep."),
            ("a", "train", 0, 1, "0", "beep."),
            ("a", "train", 1, None, " 1", "hello"),
            ("a", "train", 2, 1, "01", None),
            ("a", "train", 3, 9, "n/a", "lost"),
            ("b", "train", 0, 0, "0", "beep"),
            ("A", "train", 0, 0, "0", "unlabelled"),
            ("a", "test", 1, 0, "0", "beep"),
            ("a", "test", 0, 0, "0", None),
            ("a", "test", 2, 0, None, "hello"),
        ],
        train_labels=[
            ("a", 0, 1, 1, 0.8),
            ("a", 0, 1, 1, 0.8),
            ("a", 1, 0, 3, 1.0),
            ("b", 0, 0, 1, 1.0),
            ("b", 0, 1, 1, math.nan),
            ("silent", 0, 1, 1, 1.0),
            (None, 0, 1, 1, 1.0),
        ],
        score_requests=[
            ("r1", "a", 0),
            ("r1", "a", 0),
            ("r2", "b", 0),
            (None, "a", None),
        ],
        message_log=[
            ("m1", "beep beep", "d", 0, make_timestamp(0)),
            ("m2", "beep beep", "d", 0, make_timestamp(0)),
            ("m3", "Hello", "d", 1, make_timestamp(1_439)),
            ("m4", "", "d", 1, make_timestamp(1_440)),
        ],
        incoming_messages=[
            (1, make_timestamp(60), body(1, "beep")),
            (2, make_timestamp(119), body(1, "beep")),
            (3, make_timestamp(61), body(2, "hello")),
            (4, make_timestamp(62), body(3, "")),
            (5, make_timestamp(59), None),
        ],
        experiment_runs=[
            make_run_row("old", 0, 1),
            make_run_row("new", 5, 7),
            make_run_row("running", 9, None, status=1),
            make_run_row("deleted", 0, 1, stage="deleted"),
            make_run_row("single", 0, 1, params={}),
        ],
        run_metrics=[
            ("old", "val_logloss", 0.1, make_timestamp(9), 0),
            ("old", "val_logloss", 0.4, make_timestamp(1), 1),
            ("new", "val_logloss", 0.4, make_timestamp(7), 0),
            ("new", "val_logloss", 0.4, make_timestamp(7), 0),
            ("running", "val_logloss", math.nan, make_timestamp(9), 0),
            ("deleted", "val_logloss", 0.0, make_timestamp(1), 0),
        ],
        model_versions=[
            ("model-logreg", 1, None, "None", "first", make_timestamp(0)),
            ("model-logreg", 2, "new", "None", "second", make_timestamp(0)),
            ("model-svc", 9, "old", "None", "gone", make_timestamp(0)),
            ("model-svc", 10, "old", "None", "gone", make_timestamp(0)),
            ("model", 3, "single", "None", "gone", make_timestamp(0)),
        ],
        model_aliases=[
            ("model-logreg", "champion", 1),
            ("model-logreg", "challenger", 2),
        ],
        model_weights=[
            ("first", "beep", 2.0, LOG_FOUR),
            ("first", "hello", 1.0, -LOG_FOUR),
            ("second", "beep", 1.0, -LOG_FOUR),
        ],
    )


EMPTY_STATS = (0, 0, 0, None, None, None, None)
DOCUMENT_LEVEL_METRICS = (4, -math.log(0.8**3 * 0.2) / 4, 0.75, 0.75, 0.8)

EXPECTED = {
    analysis.label_messages: [
        *[("a", 0, 0, 1, "beep.", 1)] * 4,
        ("a", 1, 1, None, "hello", 0),
        ("a", 1, 2, 1, None, 0),
        ("b", 0, 0, 0, "beep", 0),
        ("b", 0, 0, 0, "beep", 1),
    ],
    analysis.label_coverage: [
        ("repeated", 1, 2, 2, 4),
        ("single", 1, 2, 1, 2),
        ("conflicting", 1, 1, 2, 2),
        ("silent", 1, 0, 1, 0),
        ("unlabelled", 1, 1, 0, 0),
    ],
    analysis.speaker_class_profile: [(1, 2, 2.0, 5.0, 1.0), (0, 2, 1.0, 4.5, 0.0)],
    analysis.corpus_summary_by_length: [
        (0, 2, 2, 0, 16.5, 4.5, 3.5, None),
        (2, 1, 1, 0, 25.0, 5.0, 5.0, None),
        *[(lower_bound, *EMPTY_STATS) for lower_bound in (5, 10, 20, 50)],
    ],
    preparation.scoring_set: [
        *[("r1", "a", 0, " beep", True)] * 2,
        ("r2", "b", 0, "", False),
        (None, "a", None, "", False),
    ],
    preparation.tfidf_requests: [("a", 0, "beep", 0, 1.0)],
    evaluation.message_level_evaluation: [
        ("document", *DOCUMENT_LEVEL_METRICS),
        ("mean", 4, -math.log(0.8**2 * 0.65 * 0.2) / 4, *DOCUMENT_LEVEL_METRICS[2:]),
        ("message", 7, -math.log(0.8**5 * 0.5 * 0.2) / 7, 5 / 7, 5 / 6, 0.8),
    ],
    scoring.dialog_replay: [
        ("train", "a", 1, 1, "hello", 0.2),
        ("train", "a", 2, 0, "beep.", 0.8),
        ("train", "a", 3, 0, "beep.", 0.8),
        ("train", "a", 4, 1, "", 0.5),
        ("train", "b", 1, 0, "beep", 0.8),
        ("train", "A", 1, 0, "unlabelled", 0.5),
        ("test", "a", 1, 0, "", 0.5),
        ("test", "a", 2, 0, "beep", 0.8),
        ("test", "a", 3, 0, "hello", 0.2),
    ],
    traffic.score_distinct: [
        ("m1", 2, 0.8),
        ("m2", 2, 0.8),
        ("m3", 1, 0.2),
        ("m4", 1, 0.5),
    ],
    traffic.champion_challenger: [
        (date(2025, 3, 1), 3, 2, 1, 3, 0.5, 0.6),
        (date(2025, 3, 2), 1, 1, 1, 0, 0.0, 0.0),
    ],
    traffic.vocabulary_coverage: [
        (date(2025, 3, 1), 3, 0, 7, 5, 5 / 7),
        (date(2025, 3, 2), 1, 1, 0, 0, None),
    ],
    tracking.sweep_results: [("7", "svc", "1", "0.5", 3, 2, 0.4, 0.4, 90.0)],
    registry.run_versions: [
        ("old", "model-svc", 10, 2),
        ("single", "model", 3, 1),
        *[(run_id, "model-svc", None, 0) for run_id in ("new", "running", "deleted")],
    ],
    statistics.stream_hourly_bot_rate: [
        (make_timestamp(0), 1, 1, 0, None, None),
        (make_timestamp(60), 4, 0, 3, 0.75, 0.575),
    ],
    statistics.stream_best_runs: [
        ("7", "svc", 1, "new", 0.4),
        ("7", "svc", 2, "old", 0.4),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, tiny, job):
    assert_same_rows(job(spark, tiny), EXPECTED[job])


def test_calibration_table(spark, tiny):
    rows = evaluation.calibration_table(spark, tiny).collect()
    assert all(
        row.score_bin == pytest.approx(10 * row.mean_probability - 0.5, abs=0.501)
        for row in rows
    )
    assert_same_rows(
        [(row.source, *row[2:]) for row in rows],
        [
            ("first", 3, 0.8, 2 / 3),
            ("first", 1, 0.2, 0.0),
            ("second", 3, 0.2, 2 / 3),
            ("second", 1, 0.5, 0.0),
        ],
    )


def test_planned_runs_are_logged_with_split_sizes(spark, tiny):
    entries = (
        sweeps.log_planned_runs(spark, tiny)
        .filter("run_name = 'svc-ne1-ct0.9'")
        .collect()
    )
    assert {row.entry: row.param_value or row.metric_value for row in entries} == {
        **SETTINGS,
        "consent_threshold": "0.9",
        "model_type": "svc",
        "model_params.C": "1.0",
        "model_params.class_weight": "balanced",
        "model_params.kernel": "rbf",
        "data_processing_params.tfidf_max_features": "40000",
        "data_processing_params.tfidf_min_df": "2",
        "data_processing_params.tfidf_ngram": "1-2",
        "train_num_dialogs": 1.0,
        "val_num_dialogs": 1.0,
    }


def test_dialog_file_replay_accepts_any_filename(spark, tiny, tmp_path):
    messages = [
        {"message": "10", "text": "beep", "participant_index": 1},
        {"message": 2, "text": " hello "},
        {"message": 2, "text": None, "participant_index": "1"},
        {"text": "left out", "participant_index": "n/a"},
    ]
    (tmp_path / "nested.txt").write_text(json.dumps({"d": messages}))
    (tmp_path / "lines").write_text(
        "\n".join(json.dumps(m | {"dialog_id": "d"}) for m in messages)
    )
    (tmp_path / "cut").write_text('{"d": [')
    paths = [f"{tmp_path}/*.txt", f"{tmp_path}/lines", f"{tmp_path}/cut"]
    out = f"{tmp_path}/out"

    turns = [
        ("d", 1, 0, " hello ", 0.2),
        ("d", 2, 1, "", 0.5),
        ("d", 3, 1, "beep", 0.8),
    ]
    expected = [(path, *turn) for path in ("nested.txt", "lines") for turn in turns]
    assert_same_rows(scoring.dialog_file_replay(spark, tiny, paths, out), expected)
    assert ParquetTableStore(spark, out).read("unreadable_files").collect() == [
        ("cut",)
    ]
    with pytest.raises(BotsiftError, match="no file"):
        scoring.dialog_file_replay(spark, tiny, [*paths, f"{tmp_path}/absent"])
