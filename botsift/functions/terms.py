"""Per-row term counts for words and word n-grams.

Spark has no expression that counts the elements of an array or looks them up in a large table, and
exploding and re-aggregating every term takes three times as long. Both steps are therefore
vectorized over Arrow batches, with no per-row Python code.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, concat, lit, size

from botsift.functions.sparse import SparseRows, list_lengths, vocabulary_indices
from botsift.functions.text import tokenize
from botsift.schemas import INTERCEPT
from botsift.settings import NgramRange

BAG_SCHEMA = "array<struct<term: string, term_count: bigint>>"
_ENTRIES_SCHEMA = "array<struct<column: int, term_count: bigint>>"

# Process each batch in chunks to bound task memory when texts are long.
_TOKENS_PER_STEP = 250_000


def _batch_slices(sizes: np.ndarray) -> list[slice]:
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _TOKENS_PER_STEP)) + 1
    return [slice(start, end) for start, end in pairwise([0, *starts, len(sizes)])]


def _occurrences(
    token_lists: pa.Array, context_sizes: pa.Array, ngram_range: NgramRange
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and term ID of each n-gram in a batch, plus the term dictionary."""
    sizes = list_lengths(token_lists)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    positions = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
    in_passage = positions >= context_sizes.to_numpy()[rows]
    encoded = token_lists.flatten().cast(pa.string()).dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy().astype(np.int64)

    # ngram_ids[i] is the ID of the n-gram that ends at token i, for the current n.
    ngrams, ngram_ids = words, word_ids
    row_arrays, id_arrays, term_arrays = [], [], []
    for n in range(1, ngram_range[1] + 1):
        ends = np.flatnonzero(positions >= n - 1)
        if n > 1:
            extended = pa.array(
                ngram_ids[ends - 1] * len(words) + word_ids[ends]
            ).dictionary_encode()
            prefix_ids, last_word_ids = np.divmod(
                extended.dictionary.to_numpy(), max(len(words), 1)
            )
            ngrams = pc.binary_join_element_wise(
                ngrams.take(prefix_ids), words.take(last_word_ids), " "
            )
            ngram_ids = np.zeros_like(word_ids)
            ngram_ids[ends] = extended.indices.to_numpy()
        if n >= ngram_range[0]:
            valid_ends = ends[in_passage[ends]]
            row_arrays.append(rows[valid_ends])
            id_arrays.append(ngram_ids[valid_ends] + sum(map(len, term_arrays)))
            term_arrays.append(ngrams)
    return (
        np.concatenate(row_arrays),
        np.concatenate(id_arrays),
        pa.concat_arrays(term_arrays),
    )


@dataclass(frozen=True)
class Passage:
    """The tokens of a document segment, with optional preceding context (``lead_in``).

    An n-gram may start in the context but must end in the passage, so the term counts of
    consecutive passages sum to exactly those of their concatenated text.
    """

    tokens: Column
    lead_in: Column | None = None

    @classmethod
    def of_text(cls, text: str = "text") -> "Passage":
        """Create a passage from a text column, with no preceding context."""
        return cls(tokenize(col(text)))

    def _apply(
        self, count_chunk: Callable[[pa.Array, pa.Array], pa.Array], data_type: str
    ) -> Column:
        def count_terms(token_lists: pa.Array, context_sizes: pa.Array) -> pa.Array:
            chunks = _batch_slices(list_lengths(token_lists))
            return pa.concat_arrays(
                [
                    count_chunk(token_lists[chunk], context_sizes[chunk])
                    for chunk in chunks
                ]
            )

        count_udf = arrow_udf(count_terms, data_type)
        if self.lead_in is None:
            return count_udf(self.tokens, lit(0))
        return count_udf(concat(self.lead_in, self.tokens), size(self.lead_in))

    def bag(self, ngram_range: NgramRange) -> Column:
        """Build a bag of n-grams: each distinct ``term`` with its ``term_count``.

        Every bag also contains ``INTERCEPT`` once. This preserves texts without tokens when bags
        are exploded, and matches the model's intercept when they are joined to its weights.
        """

        def count_chunk(token_lists: pa.Array, context_sizes: pa.Array) -> pa.Array:
            rows, ids, terms = _occurrences(token_lists, context_sizes, ngram_range)
            num_rows = len(token_lists)
            rows = np.append(rows, np.arange(num_rows))
            ids = np.append(ids, np.full(num_rows, len(terms)))
            counts = SparseRows.count(num_rows, rows, ids)
            entry_terms = pa.concat_arrays([terms, pa.array([INTERCEPT])]).take(
                counts.columns
            )
            return counts.as_lists(term=entry_terms, term_count=counts.values)

        return self._apply(count_chunk, BAG_SCHEMA)

    def entries(self, vocabulary: pa.Array, ngram_range: NgramRange) -> Column:
        """Count in-vocabulary terms as ``(column, term_count)`` entries sorted by ``column``."""

        def count_chunk(token_lists: pa.Array, context_sizes: pa.Array) -> pa.Array:
            rows, ids, terms = _occurrences(token_lists, context_sizes, ngram_range)
            columns = vocabulary_indices(vocabulary, terms)[ids]
            counts = SparseRows.count(
                len(token_lists), rows[columns >= 0], columns[columns >= 0]
            )
            return counts.as_lists(
                column=counts.columns.astype(np.int32), term_count=counts.values
            )

        return self._apply(count_chunk, _ENTRIES_SCHEMA)


def bag_to_entries(bag: Column, vocabulary: pa.Array) -> Column:
    """Convert a precomputed bag of n-grams to the format returned by ``Passage.entries``."""

    def index_chunk(bags: pa.Array) -> pa.Array:
        terms, counts = bags.flatten().flatten()
        rows = np.repeat(np.arange(len(bags)), list_lengths(bags))
        matrix = SparseRows(len(bags), rows, np.arange(len(rows)), counts.to_numpy())
        indexed = SparseRows.merge(
            [matrix.renumbered(vocabulary_indices(vocabulary, terms))]
        )
        return indexed.as_lists(
            column=indexed.columns.astype(np.int32), term_count=indexed.values
        )

    def index_terms(bags: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index_chunk(bags[chunk]) for chunk in _batch_slices(list_lengths(bags))]
        )

    return arrow_udf(index_terms, _ENTRIES_SCHEMA)(bag)


def pack_entries(entries: Column | str) -> Column:
    """Pack each row's entries into one binary value, for tables repeatedly sent to Python.

    Spark converts arrays element by element on every scan and transfer, but copies bytes in bulk.
    """

    def pack(entry_lists: pa.Array) -> pa.Array:
        return SparseRows.from_entries(entry_lists).as_bytes()

    return arrow_udf(pack, "binary")(entries)
