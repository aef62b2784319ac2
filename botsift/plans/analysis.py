"""Statistics of the labelled corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from botsift.functions.parsing import as_integer, as_number
from botsift.operators import analysis
from botsift.operators.messages import filter_by_dataset
from botsift.plans.ingest import validate_bundle_records
from botsift.schemas import SPEAKER_KEYS
from botsift.sources import datasets
from botsift.sources.corpus import TableCorpus
from botsift.sources.dialog_json import with_message_columns
from botsift.sources.tables import (
    read_table,
    get_results_store,
    table_path,
    overwrite_parquet,
)

LENGTH_BOUNDS = (0, 2, 5, 10, 20, 50)


def _read_train_messages(spark: SparkSession, data: str) -> DataFrame:
    return filter_by_dataset(read_table(spark, data, "dialog_messages"), "train")


def _read_train_labels(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "train_labels")


def _cast_labels(labels: DataFrame) -> DataFrame:
    return labels.withColumns(
        {
            "participant_index": as_integer(col("participant_index")),
            "is_bot": as_number(col("is_bot")).try_cast("int"),
        }
    )


def _write_and_publish_summary(
    summary: DataFrame, result_path: str, publish_to: str | None
) -> DataFrame:
    overwrite_parquet(summary, result_path)
    saved_summary = summary.sparkSession.read.schema(summary.schema).parquet(
        result_path
    )
    if publish_to:
        overwrite_parquet(
            saved_summary, f"{publish_to}/{result_path.rstrip('/').rpartition('/')[2]}"
        )
    return saved_summary


def analyze(
    spark: SparkSession,
    messages_path: str,
    labels_path: str,
    result_path: str,
    publish_to: str | None = None,
) -> DataFrame:
    """Summarise any Parquet tables of messages and labels, such as a snapshot's train and ytrain.

    The summary row overwrites ``result_path`` and is copied to the ``publish_to`` directory, if set.
    """
    messages = spark.read.parquet(messages_path)
    if "dataset" in messages.columns:
        messages = filter_by_dataset(messages, "train")
    stats = analysis.dialog_stats(
        messages, _cast_labels(spark.read.parquet(labels_path))
    )
    return _write_and_publish_summary(
        analysis.summarize(stats), result_path, publish_to
    )


def corpus_summary(
    spark: SparkSession,
    data: str,
    out: str | None = None,
    publish_to: str | None = None,
) -> DataFrame:
    """Summarise long labelled dialogs: counts, mean sizes, and punctuation versus bot presence.

    The single row is written under ``out`` and published to ``publish_to``, which defaults to
    ``out/published``.
    """
    output_dir = get_results_store(spark, out).folder
    summary = analysis.summarize(dialog_stats(spark, data))
    result_path = table_path(output_dir, "corpus_summary")
    return _write_and_publish_summary(
        summary, result_path, publish_to or f"{output_dir}/published"
    )


def label_messages(spark: SparkSession, data: str) -> DataFrame:
    """Join each training message to all of its speaker's labels, dropping unlabelled messages."""
    labelled = analysis.attach_labels(
        _read_train_messages(spark, data), _read_train_labels(spark, data)
    )
    return labelled.select(*SPEAKER_KEYS, "pos", "message", "text", "is_bot")


def dialog_stats(spark: SparkSession, data: str) -> DataFrame:
    """Compute length, punctuation and bot presence for each labelled dialog."""
    return analysis.dialog_stats(
        _read_train_messages(spark, data), _read_train_labels(spark, data)
    )


def long_dialogs(
    spark: SparkSession, data: str, more_than: int = analysis.LONG_DIALOG_THRESHOLD
) -> DataFrame:
    """Return statistics for the dialogs long enough to be included in the corpus summary."""
    return analysis.long_dialogs(dialog_stats(spark, data), more_than).drop("is_long")


def corpus_summary_by_length(
    spark: SparkSession, data: str, bounds: Sequence[int] = LENGTH_BOUNDS
) -> DataFrame:
    """Compute the corpus summary for each dialog length threshold in ``bounds``."""
    return analysis.summarize_by_length(dialog_stats(spark, data), bounds)


def label_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Report on the rows dropped or duplicated by joining messages to labels."""
    return analysis.label_coverage(
        _read_train_messages(spark, data), _read_train_labels(spark, data)
    )


def speaker_class_profile(spark: SparkSession, data: str) -> DataFrame:
    """Profile text volume and punctuation for bots and humans in the training set."""
    return analysis.class_profile(
        _read_train_messages(spark, data), TableCorpus(spark, data).labels()
    )


def dialog_length_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Compute approximate length percentiles for long dialogs, with and without a bot."""
    return analysis.length_percentiles(dialog_stats(spark, data))


def bundle_corpus_summary(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Validate raw bundles and compute a corpus summary per valid bundle and for 'all' combined.

    Writes ``rejected_bundles``, flattened ``train`` and ``ytrain``, and ``summaries`` to ``out``.
    """
    results = get_results_store(spark, out)
    records = validate_bundle_records(data, results, ("train", "ytrain"))
    flat_messages = with_message_columns(datasets.filter_by_table(records, "train"))
    messages = results.publish("train", flat_messages.drop("status", "table_name"))
    label_cols = [col("fields")[name].alias(name) for name in (*SPEAKER_KEYS, "is_bot")]
    flat_labels = datasets.filter_by_table(records, "ytrain").select(
        "path", *label_cols
    )
    labels = results.publish("ytrain", _cast_labels(flat_labels))

    stats = analysis.dialog_stats(messages, labels, ("path", "dialog_id"))
    valid_bundles = datasets.status_records(records).filter(
        col("status") == datasets.LOADED
    )
    summaries = analysis.summarize_by_scope(
        stats.withColumnRenamed("path", "scope"),
        valid_bundles.select(col("path").alias("scope")),
    )
    return results.publish("summaries", summaries)
