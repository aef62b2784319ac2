"""Incremental conversation scoring: cumulative per-message scores and per-speaker digests.

A *digest* is a single row that summarizes a speaker's history, so new messages can be scored
without rereading it. It resembles the speaker's last message, but ``text`` holds only the trailing
tokens that can start a later n-gram, and the counts of all other terms are stored in ``carried``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    inline_outer,
    lit,
    struct,
    when,
)

from botsift.functions.numeric import sigmoid, total
from botsift.functions.sparse import SparseRows, list_lengths, vocabulary_indices
from botsift.functions.terms import BAG_SCHEMA, Passage
from botsift.functions.text import last_items, tokenize
from botsift.models.classifier import Classifier, Model
from botsift.operators.ordering import BLOCK_COL, OrderedParts, Ordering, ordered_parts
from botsift.operators.scoring import normalized_dot_product, weights_table
from botsift.operators.skew import split_groups
from botsift.schemas import INTERCEPT, LOG_ORDER, PROBABILITY_COL, SPEAKER_KEYS
from botsift.session import union_all
from botsift.storage import materialize

# Target number of nonzero term counts, across consecutive contexts, in one scoring batch.
_NONZEROS_PER_BATCH = 500_000


def score_request_marker() -> Column:
    """Return the ``carried`` sentinel for an empty-text row that only requests the running score."""
    return array(struct(lit(INTERCEPT), lit(-1))).cast(BAG_SCHEMA)


def _with_bags(df: DataFrame, ordering: Ordering, model: Model) -> DataFrame:
    """Replace each text with the ``bag`` of terms it adds and the context's ``tail`` tokens.

    Every bag contains the intercept once, so its running count equals the number of messages.
    """
    lookback = max(model.ngram_range[1] - 1, 1)
    # Repartition before tokenizing: raw text is cheaper to shuffle than token arrays.
    tokenized = df.repartition(*ordering.unit).withColumn(
        "tokens", tokenize(col("text"))
    )
    with_lead_in = ordering.preceding_items(tokenized, "tokens", lookback, "lead_in")
    bag = Passage(col("tokens"), col("lead_in")).bag(model.ngram_range)
    if "carried" in df.columns:
        bag = concat(bag, coalesce("carried", array()))
    columns = {"bag": bag, "tail": last_items(concat("lead_in", "tokens"), lookback)}
    return with_lead_in.withColumns(columns).drop(
        "text", "tokens", "lead_in", "carried"
    )


def _build_bags(
    messages: DataFrame, model: Model, keys: Sequence[str], order: Sequence[str]
) -> OrderedParts:
    parts = ordered_parts(split_groups(messages, keys, text="text"), order)
    return [(_with_bags(part, ordering, model), ordering) for part, ordering in parts]


def materialize_contexts(
    messages: DataFrame,
    model: Model,
    keys: Sequence[str] = SPEAKER_KEYS,
    order: Sequence[str] = LOG_ORDER,
) -> OrderedParts:
    """Sort, tokenize and materialize messages once, for reuse in both scores and digests."""
    parts = _build_bags(messages, model, keys, order)
    return [(materialize(bags, "bags"), ordering) for bags, ordering in parts]


def _linear_margins(bags: DataFrame, ordering: Ordering, model: Model) -> DataFrame:
    """Compute linear margins from running sums of the dot product and the squared norm."""
    message_keys = [*ordering.unit, *ordering.order]
    term_count = col("term_count")
    idf = col("idf")
    weights = weights_table(bags.sparkSession, model)
    if isinstance(model, Classifier) and not ordering.in_blocks:
        # Repartition whole bags once to avoid a separate shuffle in each of the three steps below.
        bags = bags.repartition(*ordering.unit)
    known_terms = ordering.reusable(
        bags.select(*message_keys, inline_outer("bag")).join(weights, "term")
    )
    running_counts = ordering.running_sums(
        known_terms, {"so_far": term_count}, within=["term"]
    )
    deltas = running_counts.groupBy(message_keys).agg(
        F.sum(term_count * idf * col("coef")).alias("dot"),
        F.sum(idf * idf * term_count * (2 * col("so_far") - term_count)).alias(
            "square"
        ),
        total(when(col("term") == INTERCEPT, term_count)).alias("num_messages"),
    )
    sums = {name: col(name) for name in ("dot", "square", "num_messages")}
    margin = model.intercept + normalized_dot_product(col("dot"), col("square"))
    totals = ordering.running_sums(ordering.reusable(deltas), sums)
    return totals.select(*message_keys, "num_messages", margin.alias("margin"))


def _score_prefixes(batches: Iterator[pa.RecordBatch], model: Classifier):
    """Score ordered bags using a running term count vector that resets at each ``first`` row."""
    terms = pa.concat_arrays([model.terms, pa.array([INTERCEPT], model.terms.type)])
    counts = np.zeros(len(terms), np.int64)
    active_indices = np.array([model.num_terms])
    for batch in batches:
        bag_terms, bag_counts = batch["bag"].flatten().flatten()
        offsets = np.cumsum(list_lengths(batch["bag"]))[:-1]
        by_row = (
            np.split(arr, offsets)
            for arr in (vocabulary_indices(terms, bag_terms), bag_counts.to_numpy())
        )
        message_counts = []
        margins = []
        buffer = []
        nnz = 0
        for is_first, indices, increments in zip(
            batch["first"].to_pylist(), *by_row, strict=True
        ):
            if is_first:
                counts[active_indices], active_indices = 0, active_indices[-1:]
            np.add.at(counts, indices[indices >= 0], increments[indices >= 0])
            active_indices = np.union1d(active_indices, indices[indices >= 0])
            message_counts.append(counts[-1])
            buffer.append((active_indices[:-1], counts[active_indices[:-1]]))
            if (nnz := nnz + len(active_indices)) > _NONZEROS_PER_BATCH or len(
                message_counts
            ) == len(batch):
                margins.append(model.margins(SparseRows.stack(buffer)))
                buffer, nnz = [], 0
        scored = batch.drop_columns(["bag", "first"]).append_column(
            "num_messages", pa.array(message_counts)
        )
        yield scored.append_column("margin", pa.array(np.concatenate(margins)))


def _kernel_margins(
    bags: DataFrame, ordering: Ordering, model: Classifier
) -> DataFrame:
    """Compute kernel margins, which need all term counts, by seeding blocks with earlier counts."""
    message_keys = [*ordering.unit, *ordering.order]
    df = ordering.reusable(bags.select(*message_keys, lit(True).alias("own"), "bag"))
    if ordering.in_blocks:
        terms = df.select(*ordering.unit, inline("bag"))
        known_terms = terms.join(
            weights_table(bags.sparkSession, model), "term", "left_semi"
        )
        prior_counts = ordering.sums_of_earlier_blocks(
            known_terms, "term_count", within=["term"]
        )
        bag = collect_list(struct("term", "term_count")).alias("bag")
        df = union_all([df, prior_counts.groupBy(*ordering.unit).agg(bag)])
    row_number = F.row_number().over(
        Window.partitionBy(*ordering.unit).orderBy("own", *ordering.order)
    )
    schema = f"{df.drop('bag').schema.toNullable().toDDL()}, num_messages bigint, margin double"
    scored = df.withColumn("first", row_number == 1).mapInArrow(
        lambda batches: _score_prefixes(batches, model), schema
    )
    return scored.filter("own").drop("own")


def score_contexts(
    messages: DataFrame | OrderedParts,
    model: Model,
    keys: Sequence[str] = SPEAKER_KEYS,
    order: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Return the speaker's cumulative ``num_messages`` and bot probability after each message.

    Prefixes are never re-tokenized, so the cost is linear rather than quadratic in message count.
    ``order`` must uniquely identify a message. A speaker's first row may be a digest.
    ``messages`` may be the output of ``materialize_contexts``.
    """
    if isinstance(messages, DataFrame):
        content_cols = [
            name for name in ("text", "carried") if name in messages.columns
        ]
        messages = _build_bags(
            messages.select(*keys, *order, *content_cols), model, keys, order
        )
    margin_fn = _kernel_margins if model.kernel else _linear_margins
    scored = union_all(
        margin_fn(bags, ordering, model).drop(BLOCK_COL) for bags, ordering in messages
    )
    return scored.withColumn(PROBABILITY_COL, sigmoid(col("margin"))).drop("margin")


def digest_contexts(
    messages: DataFrame | OrderedParts,
    model: Model,
    keys: Sequence[str] = SPEAKER_KEYS,
    order: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Aggregate each speaker's messages and any previous digest into a single digest.

    Out-of-vocabulary terms are dropped. Additional columns are aggregated with ``max``.
    ``messages`` may be the output of ``materialize_contexts``.
    """
    if isinstance(messages, DataFrame):
        messages = materialize_contexts(messages, model, keys, order)
    bags = union_all(part.drop(BLOCK_COL) for part, _ in messages)
    extra_cols = [
        name for name in bags.columns if name not in (*keys, *order, "bag", "tail")
    ]
    latest = bags.groupBy(*keys).agg(
        F.max(struct(*order, "tail")).alias("last"),
        *(F.max(name).alias(name) for name in extra_cols),
    )

    tail_counts = latest.select(
        *keys, inline(Passage(col("last.tail")).bag(model.ngram_range))
    )
    negated_tail_counts = tail_counts.withColumn("term_count", -col("term_count"))
    terms = bags.select(*keys, inline("bag")).union(negated_tail_counts)
    known_terms = terms.join(
        weights_table(bags.sparkSession, model), "term", "left_semi"
    )
    counts = known_terms.groupBy(*keys, "term").agg(
        F.sum("term_count").alias("term_count")
    )
    carried = collect_list(struct("term", "term_count")).alias("carried")
    return latest.join(counts.groupBy(*keys).agg(carried), list(keys)).select(
        *keys,
        *(f"last.{name}" for name in order),
        *extra_cols,
        array_join("last.tail", " ").alias("text"),
        "carried",
    )
