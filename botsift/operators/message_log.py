"""Operations on the message log, which is deduplicated by message id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, when

from botsift.operators.ordering import number_rows
from botsift.operators.requests import accepted
from botsift.operators.skew import salted_join
from botsift.schemas import LOG_ORDER

LOG_COLUMNS = ("id", "text", "dialog_id", "participant_index", "created_at")
_CONTENT = ("text", "dialog_id", "participant_index")


def history(
    log: DataFrame, dialogs: DataFrame | Sequence[str] | None = None
) -> DataFrame:
    """Return messages for ``dialogs`` (ids or a table of ids; default all), numbered oldest first."""
    if isinstance(dialogs, DataFrame):
        log = log.join(dialogs, "dialog_id", "left_semi")
    elif dialogs is not None:
        log = log.filter(col("dialog_id").isin(list(dialogs)))
    turns = number_rows(log, ["dialog_id"], LOG_ORDER, "turn")
    return turns.select("dialog_id", "turn", "participant_index", "text")


def first_valid_requests(validated: DataFrame) -> DataFrame:
    """Deduplicate valid requests by id, returning the earliest as a log row with ``request_no``."""
    # Spark applies this rank limit before the shuffle, so a retry storm shuffles one row per task.
    arrival_rank = row_number().over(Window.partitionBy("id").orderBy("request_no"))
    deduplicated = (
        accepted(validated)
        .withColumn("_arrival", arrival_rank)
        .filter(col("_arrival") == 1)
    )
    return deduplicated.withColumnRenamed("received_at", "created_at").select(
        *LOG_COLUMNS, "request_no"
    )


def new_messages(validated: DataFrame, log: DataFrame) -> DataFrame:
    """Return the rows to insert for valid requests whose ids are not yet in the log."""
    return first_valid_requests(validated).join(log, "id", "left_anti")


def classify_request_outcomes(validated: DataFrame, merged_log: DataFrame) -> DataFrame:
    """Classify each request as 'invalid', 'inserted', 'repeat' or 'conflict'.

    ``merged_log`` is the log after the merge, with ``request_no`` set on newly inserted rows.
    """
    stored = merged_log.select(
        "id",
        "created_at",
        col("request_no").alias("inserted_by"),
        struct(*_CONTENT).alias("stored"),
    )
    outcome = (
        when(col("reason").isNotNull(), "invalid")
        .when(col("request_no") == col("inserted_by"), "inserted")
        .when(struct(*_CONTENT) == col("stored"), "repeat")
        .otherwise("conflict")
    )
    joined = salted_join(validated, stored, ["id"], "left")
    return joined.select("request_no", "id", outcome.alias("outcome"), "created_at")
