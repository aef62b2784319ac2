"""Streaming scoring service that writes one response per request.

Each micro-batch writes its responses and rejected requests to one table in a single write, so a
request is parsed once and is either answered or rejected exactly once. Micro-batches use the
regular batch scoring path, which supports models of any size.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from botsift.operators import requests as request_rules
from botsift.operators.scoring import score_texts
from botsift.schemas import PROBABILITY_COL
from botsift.sources.tracking import TrackingStore
from botsift.sources.versioned import VersionedTable
from botsift.streaming.running import StreamOptions, resolve_output_dir
from botsift.streaming.starts import ServingConfig, get_registry

TEXT_SCORES = "text_scores"
PREDICTIONS = "predictions"

_SCHEMA = (
    "request_no bigint, received_at timestamp, body string, reason string, id string, "
    f"message_id string, dialog_id string, participant_index int, {PROBABILITY_COL} double, "
    "scored boolean, model_name string, version bigint, chosen_by string"
)


def _table(spark: SparkSession, out: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{out}/{name}", _SCHEMA, grows=True)


def _start_response_stream(
    requests: DataFrame,
    answer: Callable[[DataFrame], DataFrame],
    out: str,
    name: str,
    options: StreamOptions,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, label: str) -> None:
        _table(requests.sparkSession, out, name).write(
            answer(batch_df).drop("text"), label
        )

    return options.start_batches(requests, process_batch, out, name)


def read_responses(
    spark: SparkSession, out: str, table: str = PREDICTIONS
) -> DataFrame:
    """Read the responses in ``PREDICTIONS`` or ``TEXT_SCORES``, including all stored metadata."""
    return request_rules.accepted(_table(spark, out, table).read())


def read_rejected(spark: SparkSession, out: str, table: str = PREDICTIONS) -> DataFrame:
    """Read quarantined requests in ``PREDICTIONS`` or ``TEXT_SCORES``, with bodies and reasons."""
    return request_rules.rejected(_table(spark, out, table).read())


def start_text_scores(
    requests: DataFrame,
    tracking: TrackingStore,
    out: str,
    serving: ServingConfig = ServingConfig(),
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Score every request that has text. The model is loaded once; a load error fails startup."""
    model = serving.start(tracking, out, fallback=False).model

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return score_texts(
            request_rules.validate(batch_df, request_rules.TEXT_FIELDS), model
        )

    return _start_response_stream(requests, score_batch, out, TEXT_SCORES, options)


def start_predictions(
    requests: DataFrame,
    tracking: TrackingStore,
    out: str,
    serving: ServingConfig = ServingConfig(),
    fallback: bool = True,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Write a prediction for every valid message, tagged with the selected model version.

    The version is resolved once, so restart the stream to pick up a new champion. If no model
    loads, every message gets an unscored default of 0.0, unless ``fallback`` is disabled.
    """
    served = serving.start(tracking, out, fallback)
    metadata_cols = {
        "model_name": lit(served.name).cast("string"),
        "version": lit(served.version).cast("bigint"),
        "chosen_by": lit(served.chosen_by).cast("string"),
    }

    def predict_batch(batch_df: DataFrame) -> DataFrame:
        return request_rules.predict(
            request_rules.validate(batch_df), served.model
        ).withColumns(metadata_cols)

    return _start_response_stream(requests, predict_batch, out, PREDICTIONS, options)


def read_versioned_predictions(spark: SparkSession, out: str) -> DataFrame:
    """Read the output of ``start_predictions``, including the model name and version."""
    columns = (*request_rules.PREDICTION_COLUMNS, "model_name", "version")
    return read_responses(spark, out).select(*columns)


def stream_text_scores(
    spark: SparkSession,
    data: str,
    out: str | None = None,
    store: str | None = None,
    serving: ServingConfig = ServingConfig(),
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Run the text-scoring service over the incoming requests and return all its responses."""
    out = resolve_output_dir(spark, out)
    requests = options.read(spark, data, "incoming_messages")
    tracking = get_registry(spark, data, store, out)
    start_text_scores(requests, tracking, out, serving, options).awaitTermination()
    return read_responses(spark, out, TEXT_SCORES).select("request_no", PROBABILITY_COL)


def stream_predictions(
    spark: SparkSession,
    data: str,
    out: str | None = None,
    store: str | None = None,
    serving: ServingConfig = ServingConfig(),
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Run the gateway over the incoming requests and return all its predictions."""
    out = resolve_output_dir(spark, out)
    requests = options.read(spark, data, "incoming_messages")
    tracking = get_registry(spark, data, store, out)
    start_predictions(
        requests, tracking, out, serving, options=options
    ).awaitTermination()
    return read_responses(spark, out).select(*request_rules.PREDICTION_COLUMNS)
