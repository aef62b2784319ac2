"""Deduplicate incoming messages without scanning the log, so cost scales with batch size.

Spark's state store holds a few values per message id and the times each speaker was seen. State
never expires, because ids must stay unique indefinitely and late messages must be processed.
Messages logged by other writers are loaded into the state store once, as *seed* rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    ifnull,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from botsift.operators import requests as request_rules
from botsift.operators.message_log import first_valid_requests
from botsift.schemas import SPEAKER_KEYS
from botsift.sources.versioned import VersionedTable
from botsift.streaming.running import StreamOptions, get_checkpoint_dir
from botsift.streaming.state import (
    batch_time,
    previous_batch_time,
    create_seed_stream,
    split_batch,
    union_with_state,
)

_MIN_LONG = -(2**63)


@dataclass(frozen=True)
class LoggedBatch:
    """A micro-batch whose new messages have been written to the log.

    ``accepted`` holds the valid requests and ``added`` the rows they added to the log.
    ``contested`` holds the added ids that an earlier batch had assigned to a later request.
    ``speakers`` holds, per speaker, the current batch time (``now``), their previous batch time
    (``previous``) and the time they were last seeded (``seeded_at``).
    """

    label: str
    accepted: DataFrame
    added: DataFrame
    contested: DataFrame
    speakers: DataFrame


def rejected_requests(spark: SparkSession, out: str) -> VersionedTable:
    """Return the logging streams' quarantine table of invalid requests, with bodies and reasons."""
    schema = "request_no bigint, received_at timestamp, body string, reason string"
    return VersionedTable(spark, f"{out}/rejected_requests", schema, grows=True)


def _build_seed_stream(log: VersionedTable, out: str, name: str) -> DataFrame:
    """Return the logged ids as a stream, reseeding only if another writer has added to the log."""
    logged_ids = log.read().select("id", *SPEAKER_KEYS, "request_no")
    version = log.last_write_outside(f"{name}-")
    return create_seed_stream(logged_ids, get_checkpoint_dir(out, name), version).drop(
        "edition"
    )


def _aggregate_state(
    accepted: DataFrame, seeds: DataFrame, track_speakers: bool
) -> DataFrame:
    """Aggregate state for each message id, and optionally each speaker, in a batch."""
    is_seed = col("is_seed")
    request_no = col("request_no")
    events = accepted.select(*seeds.columns, lit(False).alias("is_seed"))
    events = events.union(seeds.withColumn("is_seed", lit(True))).withColumn(
        "now", batch_time()
    )

    def build_key(*key_cols: str) -> Column:
        return struct(
            *(when(lit(c in key_cols), col(c)).alias(c) for c in ("id", *SPEAKER_KEYS))
        )

    keys = (
        [build_key("id"), build_key(*SPEAKER_KEYS)]
        if track_speakers
        else [build_key("id")]
    )
    agg_exprs = [
        F.min(when(is_seed, ifnull(request_no, lit(_MIN_LONG)))).alias("logged_no"),
        F.min(when(~is_seed, request_no)).alias("first_no"),
        F.min("now").alias("since"),
        F.max("now").alias("now"),
    ]
    if track_speakers:
        agg_exprs.append(F.max(when(is_seed, col("now"))).alias("seeded_at"))
        seen_at = when(~is_seed & isnull("id"), col("now"))
        agg_exprs.append(collect_set(seen_at).alias("batches"))
    keyed_df = events.select(inline(array(*keys)), request_no, is_seed, "now")
    return keyed_df.groupBy("id", *SPEAKER_KEYS).agg(*agg_exprs)


def _log_batch(
    batch_df: DataFrame, label: str, log: VersionedTable, out: str
) -> LoggedBatch:
    validated, state = split_batch(log.spark, batch_df)
    rejected_requests(log.spark, out).write(request_rules.rejected(validated), label)

    unlogged = state.filter(isnull("logged_no") | (col("first_no") < col("logged_no")))
    earliest_requests = unlogged.selectExpr(
        "id",
        "first_no AS request_no",
        "since < now OR logged_no IS NOT NULL AS is_contested",
    )
    added = first_valid_requests(validated).join(
        earliest_requests, ["id", "request_no"]
    )
    log.write(added.drop("is_contested"), label)

    speakers = state.filter(isnull("id"))
    if "batches" in state.columns:
        speakers = speakers.filter(array_contains("batches", col("now")))
        speakers = speakers.select(
            *SPEAKER_KEYS, "now", previous_batch_time().alias("previous"), "seeded_at"
        )
    conflicting_ids = added.filter("is_contested").select("id")
    accepted = request_rules.accepted(validated)
    return LoggedBatch(
        label, accepted, added.drop("is_contested"), conflicting_ids, speakers
    )


def start_logging(
    requests: DataFrame,
    log: VersionedTable,
    out: str,
    name: str,
    options: StreamOptions,
    on_batch: Callable[[LoggedBatch], None] | None = None,
) -> StreamingQuery:
    """Quarantine invalid requests, log new messages, and pass each batch to ``on_batch``."""
    validated = request_rules.validate(requests)
    state = _aggregate_state(
        request_rules.accepted(validated),
        _build_seed_stream(log, out, name),
        on_batch is not None,
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        logged_batch = _log_batch(batch_df, label, log, out)
        if on_batch is not None and not logged_batch.accepted.isEmpty():
            on_batch(logged_batch)

    return options.start_batches(
        union_with_state(validated, state), process_batch, out, name
    )
