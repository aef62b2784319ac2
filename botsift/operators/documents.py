"""Build speaker documents: a speaker's messages in one dialog, ordered and joined by spaces."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    inline_outer,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from botsift.functions.terms import Passage, bag_to_entries
from botsift.functions.text import has_tokens, tokenize
from botsift.operators.ordering import GROUP_SIZE_COL, POSITION_COL, rank_hot_rows
from botsift.operators.skew import (
    SplitGroups,
    max_group_rows,
    salted_join,
    split_groups,
)
from botsift.schemas import DIALOG_ORDER, INTERCEPT, SPEAKER_KEYS
from botsift.session import limit_batch_bytes
from botsift.settings import UNIGRAMS_AND_BIGRAMS, NgramRange
from botsift.storage import materialize

# Upper bound; scaled down when messages are long.
_MESSAGES_PER_PASSAGE = 4_000


def _concat_ordered_text(
    order: Sequence[str], condition: Column | None = None
) -> Column:
    segment = struct(*dict.fromkeys([*order, "text"]))
    segments = collect_list(segment if condition is None else when(condition, segment))
    return array_join(sort_array(segments)["text"], " ")


def _split_hot_speakers(
    messages: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    speakers: DataFrame | None,
) -> SplitGroups:
    df = messages.select(*dict.fromkeys([*keys, *order, "text"]))
    # Map-side aggregation would not shrink the shuffle and would add a sort to every scan task.
    return split_groups(df, keys, speakers, text="text", gather=True)


def _aggregate_ordinary_documents(
    groups: SplitGroups, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    extra_aggs = [first(name).alias(name) for name in groups.keys if name not in keys]
    return groups.ordinary.groupBy(*keys).agg(
        *extra_aggs,
        count("*").alias("num_messages"),
        _concat_ordered_text(order).alias("text"),
    )


def _passage_index(position: Column, groups: SplitGroups) -> Column:
    max_rows = min(_MESSAGES_PER_PASSAGE, max_group_rows(groups.hot.sparkSession))
    return floor((position - 1) / math.ceil(max_rows / groups.sizes.row_weight))


def concatenate_messages(
    messages: DataFrame,
    keys: Sequence[str] = SPEAKER_KEYS,
    order: Sequence[str] = DIALOG_ORDER,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return each speaker's ``num_messages`` and their concatenated text as ``text_concat``.

    Hot speakers are sorted and concatenated in chunks, but the final document is a single value that
    must fit Spark's 2 GB limit. Features and scores avoid this limit by using ``Documents``.
    If ``wanted`` is given, only the speakers in that table are processed.
    """
    speakers = None if wanted is None else wanted.select(*keys).distinct()
    groups = _split_hot_speakers(messages, keys, order, speakers)
    documents = _aggregate_ordinary_documents(groups, keys, order)
    if groups.hot is not None:
        ranked = rank_hot_rows(groups, order)
        passages = ranked.groupBy(
            *keys,
            GROUP_SIZE_COL,
            _passage_index(col(POSITION_COL), groups).alias("passage"),
        ).agg(_concat_ordered_text([POSITION_COL]).alias("text"))
        documents = documents.union(
            passages.groupBy(*keys, GROUP_SIZE_COL).agg(
                _concat_ordered_text(["passage"])
            )
        )
    return documents.withColumnRenamed("text", "text_concat")


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each label to its participant's document, dropping unmatched labels."""
    return salted_join(labels, documents, SPEAKER_KEYS).select(
        *SPEAKER_KEYS, "text_concat", "is_bot"
    )


def requested_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Left-join requests to documents, using empty text for participants with no messages."""
    return salted_join(requests, documents, SPEAKER_KEYS, "left").select(
        *requests.columns,
        coalesce("text_concat", lit("")).alias("text_concat"),
        col("text_concat").isNotNull().alias("has_messages"),
    )


@dataclass(frozen=True)
class Documents:
    """Documents of arbitrary length, prepared for term counting.

    An ordinary document is one row of ``whole``. A hot speaker's document is split across rows of
    ``passages``, each with a ``lead_in`` overlap for n-grams that span its start. ``keys`` identify
    a document and end with ``num_messages``. After ``counted``, both DataFrames hold a ``bag`` of
    terms instead of text.
    """

    keys: tuple[str, ...]
    ngram_range: NgramRange
    whole: DataFrame
    passages: DataFrame | None = None

    @classmethod
    def of_speakers(
        cls,
        messages: DataFrame,
        keys: Sequence[str] = SPEAKER_KEYS,
        order: Sequence[str] = DIALOG_ORDER,
        ngram_range: NgramRange = UNIGRAMS_AND_BIGRAMS,
        speakers: DataFrame | None = None,
    ) -> "Documents":
        """Group messages into documents.

        If given, ``speakers`` (one row per key) filters to those speakers and adds its other columns.
        """
        # A row can hold thousands of messages, so a row limit alone does not keep batches small.
        limit_batch_bytes(messages.sparkSession)
        groups = _split_hot_speakers(messages, keys, order, speakers)
        whole = _aggregate_ordinary_documents(groups, keys, order)
        documents = cls((*groups.keys, "num_messages"), ngram_range, whole)
        if groups.hot is None:
            return documents

        # Sort messages without tokens first, where they affect no terms. This guarantees that the
        # n - 1 messages before a passage contain at least the n - 1 tokens needed for its lead-in.
        flagged_groups = replace(
            groups, hot=groups.hot.withColumn("_wordy", has_tokens(col("text")))
        )
        ranked = rank_hot_rows(flagged_groups, ["_wordy", *order])
        current_passage = _passage_index(col(POSITION_COL), groups)
        last_passage = _passage_index(col(POSITION_COL) + ngram_range[1] - 1, groups)
        passages = (
            ranked.withColumn(
                "passage", explode(sequence(current_passage, last_passage))
            )
            .groupBy(*groups.keys, col(GROUP_SIZE_COL).alias("num_messages"), "passage")
            .agg(
                _concat_ordered_text(
                    [POSITION_COL], col("passage") == current_passage
                ).alias("text"),
                _concat_ordered_text(
                    [POSITION_COL], col("passage") > current_passage
                ).alias("lead_in"),
            )
        )
        return replace(documents, passages=passages.drop("passage"))

    def counted(self) -> "Documents":
        """Tokenize once and materialize the term counts, for jobs that read them repeatedly."""

        def materialize_bags(df: DataFrame) -> DataFrame:
            return materialize(
                df.select(*self.keys, self._bag(df).alias("bag")), "term-counts"
            )

        passages = None if self.passages is None else materialize_bags(self.passages)
        return replace(self, whole=materialize_bags(self.whole), passages=passages)

    def term_counts(self) -> DataFrame:
        """Return ``term_count`` per document and ``term``, including an ``INTERCEPT`` row."""
        counts = self.whole.select(*self.keys, inline_outer(self._bag(self.whole)))
        if self.passages is None:
            return counts
        return counts.union(self._add_up_passages(self._bag(self.passages), "term"))

    def vectors(self, vocabulary: pa.Array) -> DataFrame:
        """Return each document's sparse vector ``entries``, at most one per vocabulary term."""
        entries = self._entries(self.whole, vocabulary)
        vectors = self.whole.select(*self.keys, entries.alias("entries"))
        if self.passages is None:
            return vectors
        sums = self._add_up_passages(self._entries(self.passages, vocabulary), "column")
        entry = when(col("column").isNotNull(), struct("column", "term_count"))
        return vectors.union(
            sums.groupBy(*self.keys).agg(sort_array(collect_list(entry)))
        )

    def _bag(self, df: DataFrame) -> Column:
        return (
            col("bag")
            if "bag" in df.columns
            else _build_passage(df).bag(self.ngram_range)
        )

    def _entries(self, df: DataFrame, vocabulary: pa.Array) -> Column:
        if "bag" in df.columns:
            return bag_to_entries(col("bag"), vocabulary)
        return _build_passage(df).entries(vocabulary, self.ngram_range)

    def _add_up_passages(self, counts: Column, term_col: str) -> DataFrame:
        partial_counts = self.passages.select(*self.keys, inline_outer(counts))
        return partial_counts.groupBy(*self.keys, term_col).agg(
            F.sum("term_count").alias("term_count")
        )


def _build_passage(df: DataFrame) -> Passage:
    lead_in = tokenize(col("lead_in")) if "lead_in" in df.columns else None
    return Passage(tokenize(col("text")), lead_in)


def drop_intercept(counts: DataFrame) -> DataFrame:
    """Remove the intercept rows from the term counts."""
    return counts.filter(col("term") != INTERCEPT)
