"""Validation of raw scoring requests and formatting of prediction responses.

All transformations are row-wise and work on both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from botsift.functions.parsing import (
    as_uuid4,
    derived_uuid4,
    evaluate_once,
    json_fields,
    json_integer,
    json_string,
)
from botsift.models.classifier import Model
from botsift.operators.scoring import score_texts
from botsift.schemas import PROBABILITY_COL, SPEAKER_KEYS

# The parser for each request field, in validation order.
_FIELD_PARSERS = {
    "text": json_string,
    "dialog_id": lambda value: as_uuid4(json_string(value)),
    "id": lambda value: as_uuid4(json_string(value)),
    "participant_index": json_integer,
}

MESSAGE_FIELDS = tuple(_FIELD_PARSERS)
TEXT_FIELDS = ("text",)
PREDICTION_COLUMNS = (
    "request_no",
    "id",
    "message_id",
    *SPEAKER_KEYS,
    PROBABILITY_COL,
    "scored",
)


def validate(
    requests: DataFrame, required: tuple[str, ...] = MESSAGE_FIELDS
) -> DataFrame:
    """Parse the ``required`` fields from each ``body``, or set a rejection ``reason``.

    The reason is 'json' if the body is not a single JSON object, and otherwise the name of the
    first missing or malformed field. UUIDs are normalized to lowercase, hyphenated form. The body
    is retained only for rejected requests.
    """
    parsed = requests.withColumn(
        "_body", evaluate_once(json_fields(col("body"), required))
    )
    fields = struct(
        *[_FIELD_PARSERS[name](col("_body")[name]).alias(name) for name in required]
    )
    reason = when(col("_body").isNull(), "json")
    for name in required:
        reason = reason.when(col("_fields")[name].isNull(), name)
    return parsed.withColumn("_fields", evaluate_once(fields)).select(
        *requests.drop("body").columns,
        when(reason.isNotNull(), col("body")).alias("body"),
        reason.alias("reason"),
        *[when(reason.isNull(), col("_fields")[name]).alias(name) for name in required],
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(col("reason").isNull()).drop("reason", "body")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, in the quarantine schema."""
    invalid = validated.filter(col("reason").isNotNull())
    return invalid.select("request_no", "received_at", "body", "reason")


def as_predictions(messages: DataFrame, is_scored: bool) -> DataFrame:
    """Format messages as predictions, deriving a new ``id`` and keeping the old as ``message_id``.

    If ``is_scored`` is false, the probability defaults to 0.0. That looks like a confident "human"
    prediction, so the ``scored`` column distinguishes model output from placeholders.
    """
    return messages.withColumns(
        {
            PROBABILITY_COL: col(PROBABILITY_COL) if is_scored else lit(0.0),
            "id": derived_uuid4(lit("prediction"), col("request_no"), col("id")),
            "message_id": col("id"),
            "scored": lit(is_scored),
        }
    )


def predict(messages: DataFrame, model: Model | None) -> DataFrame:
    """Score each message independently, or return unscored placeholders if there is no model."""
    return as_predictions(
        score_texts(messages, model) if model else messages, model is not None
    )
