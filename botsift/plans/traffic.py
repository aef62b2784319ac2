"""Batch jobs over service traffic: raw requests and the message log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from botsift.models.classifier import Model
from botsift.models.serving import load_alias, load_serving, start_serving
from botsift.operators import contexts, message_log, monitoring, requests, scoring
from botsift.operators.registry import CHALLENGER, CHAMPION
from botsift.schemas import PROBABILITY_COL, SPEAKER_KEYS
from botsift.session import map_concurrently
from botsift.settings import DEFAULT_MODEL
from botsift.sources.message_log import open_log
from botsift.sources.tables import read_table, get_results_store
from botsift.sources.tracking import TrackingStore
from botsift.storage import materialize


def _read_message_log(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "message_log")


def _read_validated_requests(spark: SparkSession, data: str) -> DataFrame:
    return requests.validate(read_table(spark, data, "incoming_messages"))


def _load_serving_model(spark: SparkSession, data: str, store: str | None) -> Model:
    return load_serving(TrackingStore(spark, data, store)).model


def validate_messages(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Validate each request and return its normalized fields or its rejection reason.

    Rejected requests are also written, with their bodies, to ``rejected_requests`` under ``out``.
    """
    validated_df = materialize(_read_validated_requests(spark, data), "requests")
    get_results_store(spark, out).write(
        "rejected_requests", requests.rejected(validated_df)
    )
    return validated_df.select("request_no", "reason", "id", *SPEAKER_KEYS, "text")


def prediction_records(
    spark: SparkSession, data: str, store: str | None = None
) -> DataFrame:
    """Score a table of requests in batch to backfill the gateway's streaming predictions."""
    model_version = start_serving(TrackingStore(spark, data, store), set_champion=False)
    valid_df = requests.accepted(_read_validated_requests(spark, data))
    predictions_df = requests.predict(valid_df, model_version.model)
    return predictions_df.select(*requests.PREDICTION_COLUMNS)


def message_log_merge(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Merge requests into the message log under ``out`` and return each request's outcome.

    New rows are committed atomically, so the job is safe to rerun.
    """
    log_table = open_log(spark, get_results_store(spark, out).folder, data)
    validated_df = materialize(
        _read_validated_requests(spark, data).drop("body"), "requests"
    )
    existing_df = log_table.read().drop("request_no")
    new_messages_df = materialize(
        message_log.new_messages(validated_df, existing_df), "added"
    )
    log_table.write(new_messages_df)
    merged_df = existing_df.unionByName(new_messages_df, allowMissingColumns=True)
    return message_log.classify_request_outcomes(validated_df, merged_df)


def dialog_history(
    spark: SparkSession, data: str, dialogs: DataFrame | Sequence[str] | None = None
) -> DataFrame:
    """Return the logged messages for the given dialogs (all by default), oldest first."""
    return message_log.history(_read_message_log(spark, data), dialogs)


def score_distinct(
    spark: SparkSession, data: str, store: str | None = None
) -> DataFrame:
    """Score every logged message, running inference once per distinct text."""
    texts_df = _read_message_log(spark, data).select("id", "text")
    scored_df = scoring.score_distinct_texts(
        texts_df, _load_serving_model(spark, data, store)
    )
    return scored_df.select("id", "copies", PROBABILITY_COL)


def context_scores(
    spark: SparkSession, data: str, store: str | None = None
) -> DataFrame:
    """Score the sender's cumulative text in the dialog as of each logged message."""
    scored_df = contexts.score_contexts(
        _read_message_log(spark, data), _load_serving_model(spark, data, store)
    )
    return scored_df.select("id", *SPEAKER_KEYS, "num_messages", PROBABILITY_COL)


def dialog_verdicts(
    spark: SparkSession, data: str, store: str | None = None
) -> DataFrame:
    """Return the most likely bot and the number of predicted bots for each logged dialog."""
    return monitoring.verdicts(
        _read_message_log(spark, data), _load_serving_model(spark, data, store)
    )


def champion_challenger(
    spark: SparkSession, data: str, store: str | None = None, name: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute daily disagreement between the champion and challenger on logged messages."""
    tracking = TrackingStore(spark, data, store)
    models = map_concurrently(
        spark,
        lambda alias: load_alias(tracking, name, alias).model,
        [CHAMPION, CHALLENGER],
    )
    return monitoring.daily_disagreement(_read_message_log(spark, data), *models)


def vocabulary_coverage(
    spark: SparkSession, data: str, store: str | None = None
) -> DataFrame:
    """Compute the serving model's daily vocabulary coverage of logged messages.

    A drop in coverage indicates that the model needs retraining.
    """
    return monitoring.daily_coverage(
        _read_message_log(spark, data), _load_serving_model(spark, data, store)
    )


def traffic_distinct_approx(spark: SparkSession, data: str) -> DataFrame:
    """Estimate daily distinct dialog and text counts, and the cumulative distinct text count."""
    return monitoring.daily_distinct_counts(_read_message_log(spark, data))


def score_quantiles_approx(
    spark: SparkSession, data: str, store: str | None = None
) -> DataFrame:
    """Compute approximate daily percentiles of the serving model's scores to monitor drift."""
    return monitoring.daily_score_percentiles(
        _read_message_log(spark, data), _load_serving_model(spark, data, store)
    )
