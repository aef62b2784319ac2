"""Check that every job expressible in SQL matches its DuckDB reference on the sample tables."""

import pytest

from botsift.plans import (
    analysis,
    analysis_sql,
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    registry,
    registry_sql,
    scoring,
    scoring_sql,
    sweeps,
    sweeps_sql,
    tracking,
    tracking_sql,
    traffic,
    traffic_sql,
)
from botsift.streaming import answers, conversations, final_results_sql, statistics
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    analysis.corpus_summary: analysis_sql.CORPUS_SUMMARY,
    analysis.label_messages: analysis_sql.LABELLED_MESSAGES,
    analysis.dialog_stats: analysis_sql.DIALOG_STATS,
    analysis.long_dialogs: analysis_sql.LONG_DIALOGS,
    analysis.corpus_summary_by_length: analysis_sql.SUMMARY_BY_LENGTH,
    analysis.label_coverage: analysis_sql.LABEL_COVERAGE,
    analysis.speaker_class_profile: analysis_sql.CLASS_PROFILE,
    preparation.normalize_messages: preparation_sql.NORMALIZED_MESSAGES,
    preparation.participant_text: preparation_sql.PARTICIPANT_TEXT,
    preparation.training_set: preparation_sql.TRAINING_SET,
    preparation.scoring_set: preparation_sql.SCORING_SET,
    preparation.split_plan: preparation_sql.SPLIT_PLAN,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.ngram_counts: preparation_sql.NGRAM_COUNTS,
    preparation.vocabulary: preparation_sql.VOCABULARY,
    preparation.tfidf: preparation_sql.TRAINING_VECTORS,
    preparation.tfidf_requests: preparation_sql.REQUEST_VECTORS,
    sweeps.sweep_grid: sweeps_sql.SWEEP_GRID,
    sweeps.log_planned_runs: sweeps_sql.PLANNED_RUN_ENTRIES,
    evaluation.evaluation_report: evaluation_sql.EVALUATION_REPORT,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_TABLE,
    evaluation.threshold_metrics: evaluation_sql.THRESHOLD_METRICS,
    evaluation.message_level_evaluation: evaluation_sql.METRICS_BY_GRAIN,
    scoring.predict_proba: scoring_sql.DOCUMENT_PROBABILITIES,
    scoring.dialog_replay: scoring_sql.REPLAYED_DIALOGS,
    scoring.champion_submission: scoring_sql.SUBMISSION,
    scoring.model_roundtrip: scoring_sql.SAVED_MODEL_SCORES,
    traffic.validate_messages: traffic_sql.VALIDATION,
    traffic.prediction_records: traffic_sql.PREDICTIONS,
    traffic.message_log_merge: traffic_sql.MERGE_OUTCOMES,
    traffic.dialog_history: traffic_sql.DIALOG_HISTORY,
    traffic.score_distinct: traffic_sql.TEXT_SCORES,
    traffic.context_scores: traffic_sql.CONTEXT_SCORES,
    traffic.dialog_verdicts: traffic_sql.DIALOG_VERDICTS,
    traffic.champion_challenger: traffic_sql.DAILY_DISAGREEMENT,
    traffic.vocabulary_coverage: traffic_sql.DAILY_COVERAGE,
    tracking.run_store_scan: tracking_sql.STORED_RUNS,
    tracking.run_store_params: tracking_sql.STORED_PARAMS,
    tracking.run_store_metrics: tracking_sql.STORED_METRICS,
    tracking.run_store_registry: tracking_sql.STORED_VERSIONS,
    tracking.run_store_import: tracking_sql.IMPORT_COUNTS,
    tracking.latest_run_metrics: tracking_sql.LATEST_METRICS,
    tracking.run_leaderboard: tracking_sql.LEADERBOARD,
    tracking.sweep_results: tracking_sql.SETTINGS_REPORT,
    registry.run_versions: registry_sql.RUN_VERSIONS,
    registry.latest_versions: registry_sql.LATEST_VERSIONS,
    registry.register_versions: registry_sql.NEW_VERSIONS,
    registry.resolve_model_versions: registry_sql.RESOLVED_VERSIONS,
    registry.ensure_champion: registry_sql.ALIASES_WITH_CHAMPIONS,
    registry.promote_models: registry_sql.PROMOTIONS,
    registry.load_serving_model: registry_sql.SERVING_MODEL,
    answers.stream_text_scores: final_results_sql.TEXT_SCORES,
    answers.stream_predictions: traffic_sql.PREDICTIONS,
    conversations.stream_message_log: final_results_sql.FULL_MESSAGE_LOG,
    conversations.stream_context_score: final_results_sql.LIVE_SCORES,
    statistics.stream_hourly_bot_rate: final_results_sql.HOURLY_BOT_RATE,
    statistics.stream_dialog_stats: analysis_sql.DIALOG_STATS,
    statistics.stream_best_runs: final_results_sql.BEST_RUNS,
}

SKEW_AWARE_JOBS = [
    analysis.label_messages,
    preparation.participant_text,
    preparation.training_set,
    preparation.scoring_set,
    preparation.ngram_counts,
    preparation.tfidf,
    evaluation.evaluation_report,
    evaluation.message_level_evaluation,
    scoring.predict_proba,
    scoring.dialog_replay,
    scoring.champion_submission,
    traffic.message_log_merge,
    traffic.dialog_history,
    traffic.score_distinct,
    traffic.context_scores,
    traffic.dialog_verdicts,
    registry.register_versions,
    registry.resolve_model_versions,
    conversations.stream_context_score,
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data, job):
    assert_matches_sql(job(spark, data), data, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", SKEW_AWARE_JOBS)
def test_job_matches_reference_sql_with_skew_handling(
    spark, small_data, hot_groups, job
):
    assert_matches_sql(job(spark, small_data), small_data, SQL_BY_JOB[job])
