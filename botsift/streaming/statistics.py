"""Streams that update reports incrementally, writing only the rows that each batch changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from botsift.functions.numeric import total
from botsift.models.classifier import Model
from botsift.operators import analysis, monitoring
from botsift.operators import runs as run_rules
from botsift.operators.messages import filter_by_dataset
from botsift.operators.requests import validate
from botsift.schemas import SPEAKER_KEYS
from botsift.session import union_all
from botsift.sources.tables import read_table
from botsift.sources.versioned import VersionedTable
from botsift.storage import materialize
from botsift.streaming.running import (
    StreamOptions,
    get_checkpoint_dir,
    resolve_output_dir,
)
from botsift.streaming.starts import ServingConfig, get_registry
from botsift.streaming.state import (
    batch_time,
    previous_batch_time,
    create_seed_stream,
    split_batch,
    union_with_state,
    write_batch,
    read_batches,
)

_RANKING_PARTITION_COLS = ["experiment_id", "model_class"]


def get_hourly_stats_table(spark: SparkSession, out: str) -> VersionedTable:
    """Return the traffic statistics table, with one row per hour."""
    schema = (
        "hour_start timestamp, num_requests bigint, num_rejected bigint, num_flagged bigint, "
        "bot_rate double, mean_probability double, probability_sum double"
    )
    return VersionedTable(spark, f"{out}/hours", schema, ("hour_start",))


def start_hourly_bot_rate(
    requests: DataFrame,
    model: Model,
    out: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Merge batch totals into the hourly stats. With one row per hour, no watermark is needed."""
    hourly_table = get_hourly_stats_table(requests.sparkSession, out)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_totals = materialize(
            monitoring.hourly_totals(validate(batch_df), model), "hours"
        )
        previous_totals = hourly_table.read(before=label).join(
            batch_totals, "hour_start", "left_semi"
        )
        totals = (
            batch_totals.union(previous_totals.select(batch_totals.columns))
            .groupBy("hour_start")
            .sum()
        )
        hourly_table.write(
            monitoring.hourly_rates(totals.toDF(*batch_totals.columns)), label
        )

    return options.start_batches(requests, process_batch, out, "hours")


def _get_dialog_totals_table(spark: SparkSession, out: str) -> VersionedTable:
    schema = (
        "dialog_id string, num_messages bigint, num_chars bigint, "
        "num_punctuated bigint, has_bot int, batch bigint"
    )
    return VersionedTable(
        spark, f"{out}/dialog_totals", schema, ("dialog_id",), grows=True
    )


def read_dialog_stats(spark: SparkSession, out: str) -> DataFrame:
    """Read the statistics of every dialog processed by ``start_dialog_stats``."""
    return analysis.stats_from_totals(_get_dialog_totals_table(spark, out).read())


def get_summary_table(spark: SparkSession, out: str) -> VersionedTable:
    """Return the single-row corpus summary table refreshed by ``start_dialog_stats``."""
    schema = (
        "num_dialogs bigint, num_bot_dialogs bigint, num_human_dialogs bigint, "
        "avg_dialog_length double, avg_text_length double, avg_num_messages double, "
        "punctuation_is_bot_corr double"
    )
    return VersionedTable(spark, f"{out}/corpus_summary", schema)


def _aggregate_dialog_state(
    messages: DataFrame, labels: DataFrame, checkpoint_dir: str
) -> DataFrame:
    """Aggregate each dialog's label counts and the ``batches`` that contained its messages."""
    labels = labels.select(*SPEAKER_KEYS, "is_bot").dropna(subset=list(SPEAKER_KEYS))
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)"))
    label_counts = collect_list(struct("participant_index", "is_bot", "count")).alias(
        "labels"
    )
    dialog_labels = (
        labels.groupBy(labels.columns).count().groupBy("dialog_id").agg(label_counts)
    )
    seeds = create_seed_stream(
        dialog_labels, checkpoint_dir, labels.agg(checksum).first()[0]
    )
    events = union_all([messages.select("dialog_id"), seeds]).withColumn(
        "now", batch_time()
    )
    return events.groupBy("dialog_id").agg(
        F.max("now").alias("now"),
        collect_set(when(isnull("edition"), col("now"))).alias("batches"),
        max_by("labels", "edition").alias("labels"),
    )


def start_dialog_stats(
    messages: DataFrame,
    labels: DataFrame,
    out: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Merge each batch into the per-dialog totals and apply the delta to the corpus summary.

    The state store tracks each dialog's labels and the batch that last wrote it, so a batch reads
    only those writes. Labels that are new or changed at a restart apply only to later messages.
    """
    spark = labels.sparkSession
    totals_table = _get_dialog_totals_table(labels.sparkSession, out)
    empty_sums = analysis.summary_sums(
        analysis.stats_from_totals(totals_table.read(only=()))
    )
    schema = f"{empty_sums.schema.toDDL()}, key int"
    sums_table = VersionedTable(spark, f"{out}/summary_sums", schema, ("key",))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_messages, affected = split_batch(spark, batch_df)
        affected = affected.filter(array_contains("batches", col("now")))
        if affected.isEmpty():
            return
        batch_time_ms = affected.first().now
        dialog_labels = affected.select("dialog_id", inline("labels"))
        affected = affected.select("dialog_id", previous_batch_time().alias("batch"))
        stored_totals = read_batches(totals_table, affected.select("batch"))
        previous_totals = materialize(
            stored_totals.join(affected, affected.columns).drop("batch"), "totals"
        )
        batch_totals = analysis.dialog_totals(
            new_messages, dialog_labels, copies=col("count")
        )
        updated_totals = materialize(
            analysis.merge_totals(previous_totals.unionByName(batch_totals)), "totals"
        )
        write_batch(totals_table, updated_totals, batch_time_ms)

        signed_totals = ((previous_totals, -1), (updated_totals, 1))
        deltas = [
            analysis.summary_sums(analysis.stats_from_totals(df), sign)
            for df, sign in signed_totals
        ]
        combined_sums = union_all([sums_table.read(before=label), *deltas])
        corpus_totals = combined_sums.agg(
            *(total(name).alias(name) for name in empty_sums.columns)
        )
        sums_table.write(corpus_totals.withColumn("key", lit(0)), label)
        get_summary_table(spark, out).replace(
            analysis.summary_from_sums(sums_table.read())
        )

    state = _aggregate_dialog_state(
        messages, labels, get_checkpoint_dir(out, "dialog_stats")
    )
    return options.start_batches(
        union_with_state(messages, state), process_batch, out, "dialog_stats"
    )


def get_best_runs_table(spark: SparkSession, out: str) -> VersionedTable:
    """Return the table of top-ranked runs per experiment and model class."""
    schema = "experiment_id string, model_class string, place int, run_id string, val_logloss double"
    return VersionedTable(
        spark, f"{out}/best_runs", schema, (*_RANKING_PARTITION_COLS, "place")
    )


def start_best_runs(
    metrics: DataFrame,
    runs: DataFrame,
    out: str,
    top_n: int = 2,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Incrementally update the best runs table.

    A new metric value can worsen a top run's loss, so the latest loss of every run is stored and
    the groups affected by each batch are re-ranked.
    """
    spark = runs.sparkSession
    best_runs_table = get_best_runs_table(spark, out)
    schema = (
        "run_id string, experiment_id string, model_class string, start_time timestamp, "
        "val_logloss double"
    )
    losses_table = VersionedTable(spark, f"{out}/run_losses", schema, ("run_id",))
    candidates = run_rules.candidate_runs(runs).select(
        "run_id", *_RANKING_PARTITION_COLS, "start_time"
    )

    def process_batch(updates: DataFrame, label: str) -> None:
        updates = materialize(updates, "losses").join(candidates, "run_id")
        losses_table.write(updates, label)
        runs_to_rank = losses_table.read().join(
            updates.select(_RANKING_PARTITION_COLS).distinct(),
            _RANKING_PARTITION_COLS,
            "left_semi",
        )
        best_runs_table.write(
            run_rules.best_runs(runs_to_rank, top_n).drop("start_time"), label
        )

    return options.start_batches(
        run_rules.latest_losses(metrics), process_batch, out, "best_runs"
    )


def stream_hourly_bot_rate(
    spark: SparkSession,
    data: str,
    out: str | None = None,
    store: str | None = None,
    serving: ServingConfig = ServingConfig(),
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream the incoming requests and return hourly rejection counts and predicted bot rates."""
    out = resolve_output_dir(spark, out)
    requests = options.read(spark, data, "incoming_messages")
    model = serving.start(
        get_registry(spark, data, store, out), out, fallback=False
    ).model
    start_hourly_bot_rate(requests, model, out, options).awaitTermination()
    return get_hourly_stats_table(spark, out).read().drop("probability_sum")


def stream_dialog_stats(
    spark: SparkSession,
    data: str,
    out: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream the dialog messages and return the statistics of every labelled dialog."""
    out = resolve_output_dir(spark, out)
    labels = read_table(spark, data, "train_labels")
    messages = filter_by_dataset(options.read(spark, data, "dialog_messages"), "train")
    start_dialog_stats(messages, labels, out, options).awaitTermination()
    return read_dialog_stats(spark, out)


def stream_best_runs(
    spark: SparkSession,
    data: str,
    out: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream the run metrics and return the two best runs per experiment and model class."""
    out = resolve_output_dir(spark, out)
    runs = read_table(spark, data, "experiment_runs")
    metrics = options.read(spark, data, "run_metrics")
    start_best_runs(metrics, runs, out, options=options).awaitTermination()
    return get_best_runs_table(spark, out).read()
