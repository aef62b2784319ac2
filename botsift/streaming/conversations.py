"""Streams that maintain the message log and score participants from their conversation history.

Each batch stores a context digest per speaker, which the next batch with that speaker updates
incrementally. The log is read only for speakers without a valid digest: when a logged dialog is
first continued, a message arrives late or is superseded by another with the same id, or the model's
vocabulary has changed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from botsift.functions.terms import BAG_SCHEMA
from botsift.models.classifier import Classifier, Model
from botsift.models.serving import ServedModel
from botsift.operators import requests as request_rules
from botsift.operators.contexts import (
    materialize_contexts,
    digest_contexts,
    score_request_marker,
    score_contexts,
)
from botsift.operators.message_log import LOG_COLUMNS
from botsift.operators.ordering import OrderedParts
from botsift.schemas import LOG_ORDER, PROBABILITY_COL, SPEAKER_KEYS
from botsift.session import union_all
from botsift.sources.message_log import open_log
from botsift.sources.versioned import VersionedTable
from botsift.storage import materialize
from botsift.streaming.arrivals import LoggedBatch, start_logging
from botsift.streaming.running import (
    StreamOptions,
    get_checkpoint_dir,
    resolve_output_dir,
)
from botsift.streaming.starts import ServingConfig, get_registry
from botsift.streaming.state import write_batch, read_batches

_ARRIVAL_ORDER = ("request_no", *LOG_ORDER)
_SPEAKER_SCHEMA = "dialog_id string, participant_index int"


@dataclass(frozen=True)
class _ContextStore:
    """A stream's context digests, stored in its checkpoint directory and keyed by batch time."""

    log: VersionedTable
    folder: str
    order: tuple[str, ...]
    model: Model
    vocabulary: str

    def _table(self, name: str, schema: str) -> VersionedTable:
        return VersionedTable(
            self.log.spark, f"{self.folder}/{name}", f"{schema}, batch bigint"
        )

    @property
    def _digests(self) -> VersionedTable:
        return self._table(
            "digests", f"{self.log.schema}, carried {BAG_SCHEMA}, vocabulary string"
        )

    @property
    def _losses(self) -> VersionedTable:
        """Speakers whose message was superseded by an earlier request that arrived late."""
        return self._table("losses", _SPEAKER_SCHEMA)

    def _usable_digests(self, speakers: DataFrame, rows: DataFrame) -> DataFrame:
        """Return the digests that are not stale and sort before all of their speaker's new rows."""
        stored_digests = read_batches(self._digests, speakers.select("previous"))
        first_rows = rows.groupBy(*SPEAKER_KEYS).agg(
            F.min(struct(*self.order)).alias("first")
        )
        invalidations = (
            self._losses.read()
            .groupBy(*SPEAKER_KEYS)
            .agg(F.max("batch").alias("lost_at"))
        )
        join_keys = list(SPEAKER_KEYS)
        batch_col = col("batch")
        return (
            stored_digests.filter(col("vocabulary") == self.vocabulary)
            .join(
                speakers.join(first_rows, join_keys, "left").join(
                    invalidations, join_keys, "left"
                ),
                join_keys,
            )
            .filter(batch_col == greatest("previous", "seeded_at", "lost_at"))
            .filter(isnull("first") | (struct(*self.order) < col("first")))
            .select(stored_digests.drop("vocabulary", "batch").columns)
        )

    def extend(
        self, batch: LoggedBatch, score_requests: DataFrame | None = None
    ) -> tuple[DataFrame, OrderedParts, DataFrame]:
        """Apply a batch and store the new digests. ``score_requests`` add nothing to a context.

        Returns the affected speakers, the term counts of their contexts, and their digests.
        """
        join_keys = list(SPEAKER_KEYS)
        speakers = batch.speakers
        batch_time_ms = speakers.first().now
        request_dfs = [] if score_requests is None else [score_requests]
        affected = speakers.select(
            *join_keys, coalesce("previous", "seeded_at").alias("batch")
        )
        if not batch.contested.isEmpty():
            superseded = self.log.read(before=batch.label).join(batch.contested, "id")
            superseded = materialize(
                superseded.select(*join_keys, lit(batch_time_ms).alias("batch")),
                "losses",
            )
            self._losses.write(superseded, batch.label)
            affected = affected.union(superseded)

        new_rows = union_all([batch.added, *request_dfs])
        valid_digests = materialize(self._usable_digests(speakers, new_rows), "digests")
        to_rebuild = materialize(
            affected.dropna().join(valid_digests, join_keys, "left_anti"), "speakers"
        )
        context_dfs = [
            valid_digests,
            batch.added.join(to_rebuild, join_keys, "left_anti"),
            *request_dfs,
        ]
        if not to_rebuild.isEmpty():
            context_dfs.append(self.log.read().join(to_rebuild, join_keys, "left_semi"))
        context_rows = materialize(union_all(context_dfs), "contexts")

        term_counts = materialize_contexts(context_rows, self.model, order=self.order)
        digests = digest_contexts(term_counts, self.model, order=self.order)
        write_batch(
            self._digests,
            digests.withColumn("vocabulary", lit(self.vocabulary)),
            batch_time_ms,
        )
        return affected.select(*join_keys).distinct(), term_counts, digests


def _create_context_store(
    log: VersionedTable, model: Model, out: str, name: str, order: tuple[str, ...]
) -> _ContextStore:
    return _ContextStore(
        log, get_checkpoint_dir(out, name), order, model, model.vocabulary_id()
    )


def start_message_log(
    requests: DataFrame,
    log: VersionedTable,
    out: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Log valid messages, deduplicating by id and keeping the earliest request."""
    return start_logging(requests, log, out, "message_log", options)


def _get_context_scores_table(spark: SparkSession, out: str) -> VersionedTable:
    schema = (
        f"{_SPEAKER_SCHEMA}, num_messages bigint, last_message_at timestamp, "
        f"{PROBABILITY_COL} double, request_no bigint"
    )
    return VersionedTable(
        spark, f"{out}/context_scores", schema, SPEAKER_KEYS, grows=True
    )


def start_context_scores(
    requests: DataFrame,
    log: VersionedTable,
    model: Model,
    out: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Log messages and rescore the speakers affected by each batch using their full context."""
    context_store = _create_context_store(log, model, out, "context_scores", LOG_ORDER)

    def rescore_speakers(batch: LoggedBatch) -> None:
        speakers, _, digests = context_store.extend(batch)
        scores = score_contexts(digests, model, order=("created_at", "request_no"))
        updates = speakers.join(scores, list(SPEAKER_KEYS), "left")
        updates = updates.withColumnRenamed("created_at", "last_message_at")
        _get_context_scores_table(log.spark, out).write(updates, batch.label)

    return start_logging(
        requests, log, out, "context_scores", options, rescore_speakers
    )


def read_context_scores(spark: SparkSession, out: str) -> DataFrame:
    """Read the current score of every participant with a message received as a request."""
    return (
        _get_context_scores_table(spark, out)
        .read()
        .filter(isnotnull("request_no"))
        .drop("request_no")
    )


def get_gateway_predictions_table(spark: SparkSession, out: str) -> VersionedTable:
    """Return the predictions table written by ``start_dialog_gateway``."""
    schema = (
        f"request_no bigint, id string, message_id string, {_SPEAKER_SCHEMA}, stored boolean, "
        f"num_messages bigint, {PROBABILITY_COL} double, scored boolean"
    )
    return VersionedTable(spark, f"{out}/dialog_predictions", schema, grows=True)


def start_dialog_gateway(
    requests: DataFrame,
    log: VersionedTable,
    served: ServedModel,
    out: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Log messages and score each valid request using its speaker's context as of that request.

    Retries get a prediction but do not extend the context. Without a model, context messages are
    counted but not scored.
    """
    model = served.model or Classifier.without_terms()
    context_store = _create_context_store(
        log, model, out, "dialog_gateway", _ARRIVAL_ORDER
    )

    def write_predictions(batch: LoggedBatch) -> None:
        retries = batch.accepted.join(batch.added, "request_no", "left_anti")
        score_requests = retries.select(
            *SPEAKER_KEYS, "id", "request_no", score_request_marker().alias("carried")
        )
        _, term_counts, _ = context_store.extend(batch, score_requests)
        scores = score_contexts(term_counts, model, order=_ARRIVAL_ORDER)
        scores = scores.withColumn("stored", isnotnull("created_at")).drop("created_at")
        batch_requests = union_all(
            [batch.added.withColumn("stored", lit(True)), retries]
        )
        scores = scores.join(
            batch_requests.fillna(False, "stored"),
            ["request_no", "stored"],
            "left_semi",
        )
        predictions = request_rules.as_predictions(scores, served.model is not None)
        get_gateway_predictions_table(log.spark, out).write(predictions, batch.label)

    return start_logging(
        requests, log, out, "dialog_gateway", options, write_predictions
    )


def stream_message_log(
    spark: SparkSession,
    data: str,
    out: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Add the incoming requests to the message log and return the full log."""
    out = resolve_output_dir(spark, out)
    requests = options.read(spark, data, "incoming_messages")
    log = open_log(spark, out, data)
    start_message_log(requests, log, out, options).awaitTermination()
    return log.read().select(*LOG_COLUMNS)


def stream_context_score(
    spark: SparkSession,
    data: str,
    out: str | None = None,
    store: str | None = None,
    serving: ServingConfig = ServingConfig(),
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream the incoming requests and return each active participant's current score."""
    out = resolve_output_dir(spark, out)
    requests = options.read(spark, data, "incoming_messages")
    model = serving.start(
        get_registry(spark, data, store, out), out, fallback=False
    ).model
    log = open_log(spark, out, data)
    start_context_scores(requests, log, model, out, options).awaitTermination()
    return read_context_scores(spark, out)


def stream_dialog_gateway(
    spark: SparkSession,
    data: str,
    out: str | None = None,
    store: str | None = None,
    serving: ServingConfig = ServingConfig(),
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Validate and store the incoming requests, and score each using its conversation history.

    Requests should arrive in ``request_no`` order, because predictions are never updated.
    """
    out = resolve_output_dir(spark, out)
    requests = options.read(spark, data, "incoming_messages")
    served = serving.start(get_registry(spark, data, store, out), out, fallback=True)
    log = open_log(spark, out, data)
    start_dialog_gateway(requests, log, served, out, options).awaitTermination()
    return get_gateway_predictions_table(spark, out).read().drop("id")
