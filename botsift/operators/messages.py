"""Cast and clean flattened dialog messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from botsift.functions.parsing import as_integer
from botsift.operators.ordering import number_rows


def _participant_index() -> Column:
    return as_integer(col("participant_index"))


def filter_by_dataset(messages: DataFrame, dataset: str) -> DataFrame:
    """Filter messages to the ``train`` or ``test`` split and drop the ``dataset`` column."""
    return messages.filter(col("dataset") == dataset).drop("dataset")


def filter_valid_participants(messages: DataFrame) -> DataFrame:
    """Parse ``participant_index`` as an integer and drop messages where it is missing or invalid."""
    parsed = messages.withColumn("participant_index", _participant_index())
    return parsed.filter(col("participant_index").isNotNull())


def filter_invalid_participants(messages: DataFrame) -> DataFrame:
    """Return the messages rejected by ``filter_valid_participants``, unchanged."""
    return messages.filter(_participant_index().isNull())


def normalize(messages: DataFrame, null_text: str = "") -> DataFrame:
    """Drop invalid participants; fill null message numbers with 0 and null text with ``null_text``."""
    defaults = {"text": coalesce("text", lit(null_text))}
    if "message" in messages.columns:
        defaults["message"] = zeroifnull("message")
    return filter_valid_participants(messages).withColumns(defaults)


def with_client_turn_numbers(messages: DataFrame, origin: str = "dataset") -> DataFrame:
    """Number turns per origin and dialog to match the client. A null participant defaults to 0."""
    participant = coalesce(col("participant_index").cast("string"), lit("0"))
    turns = normalize(messages.withColumn("participant_index", participant))
    order = ["message", "pos", "participant_index", "text"]
    return number_rows(turns, [origin, "dialog_id"], order, "turn")
