"""Batch scoring of stored dialogs and requests with registered models."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from botsift.models.serving import load_alias, load_version, register_model
from botsift.models.store import save_model
from botsift.operators import messages, scoring
from botsift.operators.registry import CHAMPION
from botsift.plans.ingest import json_auto_scan
from botsift.schemas import DATASET_SPEAKER_KEYS, PROBABILITY_COL
from botsift.settings import BOT_THRESHOLD, DEFAULT_MODEL
from botsift.sources.corpus import TableCorpus
from botsift.sources.csv_files import read_submission, write_submission
from botsift.sources.tables import read_table, get_results_store
from botsift.sources.tracking import TrackingStore
from botsift.storage import materialize


def predict_proba(
    spark: SparkSession,
    data: str,
    store: str | None = None,
    name: str = DEFAULT_MODEL,
    alias: str = CHAMPION,
    threshold: float = BOT_THRESHOLD,
) -> DataFrame:
    """Return the bot probability and predicted label for each participant's full document."""
    model = load_alias(TrackingStore(spark, data, store), name, alias).model
    normalized_df = messages.normalize(read_table(spark, data, "dialog_messages"))
    scored_df = scoring.score_documents(normalized_df, model, DATASET_SPEAKER_KEYS)
    return scoring.with_label(scored_df.drop("num_messages"), threshold)


def dialog_replay(
    spark: SparkSession,
    data: str,
    store: str | None = None,
    name: str = DEFAULT_MODEL,
    alias: str = CHAMPION,
) -> DataFrame:
    """Replay stored dialogs by turn, scoring each message independently as the service would."""
    model = load_alias(TrackingStore(spark, data, store), name, alias).model
    turns_df = messages.with_client_turn_numbers(
        read_table(spark, data, "dialog_messages")
    )
    columns = ("dataset", "dialog_id", "turn", "participant_index", "text")
    return scoring.score_texts(turns_df.select(*columns), model)


def dialog_file_replay(
    spark: SparkSession,
    data: str | None,
    paths: Sequence[str] = (),
    out: str | None = None,
    store: str | None = None,
    name: str = DEFAULT_MODEL,
    alias: str = CHAMPION,
) -> DataFrame:
    """Replay dialog files without loading them into tables, scoring each message independently.

    Reads ``paths`` if given, otherwise the standalone files in ``data``. Files that are neither
    nested dialogs nor JSON Lines are listed in ``unreadable_files`` under ``out``.
    """
    model = load_alias(TrackingStore(spark, data, store), name, alias).model
    turns_df = messages.with_client_turn_numbers(
        json_auto_scan(spark, data, out, paths), origin="path"
    )
    columns = ("path", "dialog_id", "turn", "participant_index", "text")
    return scoring.score_texts(turns_df.select(*columns), model)


def champion_submission(
    spark: SparkSession,
    data: str,
    out: str | None = None,
    store: str | None = None,
    name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Score all requests with the champion model, write ``out/submission.csv`` and read it back."""
    corpus = TableCorpus(spark, data)
    model = load_alias(TrackingStore(spark, data, store), name).model
    scored_df = scoring.score_requests(
        corpus.requests(), corpus.messages("test"), model
    )
    # Materialize the scores first because sorting scans its input twice.
    submission_df = materialize(
        scored_df.select("id", col(PROBABILITY_COL).alias("is_bot")), "scores"
    )
    path = f"{get_results_store(spark, out).folder}/submission.csv"
    write_submission(submission_df, path)
    return read_submission(spark, path)


def model_roundtrip(
    spark: SparkSession, data: str, store: str | None = None, name: str = DEFAULT_MODEL
) -> DataFrame:
    """Save the champion model as a new version and score the requests with both versions.

    Use this to migrate an externally trained model from the imported weights table to the store.
    """
    tracking = TrackingStore(spark, data, store)
    corpus = TableCorpus(spark, data)
    original = load_alias(tracking, name)
    model_dir = f"{tracking.folder}/models/{uuid.uuid4().hex}"
    save_model(spark, original.model, model_dir)
    reloaded = load_version(tracking, name, register_model(tracking, name, model_dir))

    result_df = corpus.requests().withColumn(
        "version", lit(reloaded.version).cast("bigint")
    )
    for column, model_version in (
        ("probability_before", original),
        ("probability_after", reloaded),
    ):
        scored_df = scoring.score_requests(
            result_df, corpus.messages("test"), model_version.model
        )
        result_df = scored_df.withColumnRenamed(PROBABILITY_COL, column)
    return result_df.select("id", "version", "probability_before", "probability_after")
