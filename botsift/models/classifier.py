"""A fitted text classifier that is small enough to serialise with every task."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_xor, lit, map_from_arrays, xxhash64

from botsift.functions.sparse import SparseRows, vocabulary_indices
from botsift.models.kernel import RadialKernel
from botsift.schemas import INTERCEPT
from botsift.settings import UNIGRAMS_AND_BIGRAMS, NgramRange


@dataclass(frozen=True)
class Classifier:
    """A TF-IDF vocabulary in code point order, with the coefficients used to compute margins.

    After calibration, the margin is the log-odds that a bot wrote the text. With a ``kernel``,
    ``coef`` applies to its term features and ``kernel_coef`` to the extra features after them.
    """

    terms: pa.Array
    idf: np.ndarray
    coef: np.ndarray
    intercept: float
    ngram_range: NgramRange = UNIGRAMS_AND_BIGRAMS
    kernel: RadialKernel | None = None
    kernel_coef: np.ndarray = field(default_factory=lambda: np.empty(0))

    @classmethod
    def from_weights(cls, weights: pa.Table, **kwargs) -> "Classifier":
        """Build a classifier from ``term, idf, coef`` rows. A missing intercept defaults to 0."""
        is_intercept = pc.equal(weights["term"], INTERCEPT)
        term_weights = weights.filter(pc.invert(is_intercept)).sort_by("term")
        return cls(
            term_weights["term"].combine_chunks(),
            term_weights["idf"].to_numpy(),
            term_weights["coef"].to_numpy(),
            float(sum(weights.filter(is_intercept)["coef"].to_pylist())),
            **kwargs,
        )

    @classmethod
    def without_terms(cls) -> "Classifier":
        """Return a classifier with an empty vocabulary that gives every text a margin of 0."""
        return cls(pa.array([], pa.string()), np.empty(0), np.empty(0), 0.0)

    @property
    def num_terms(self) -> int:
        """The size of the vocabulary."""
        return len(self.terms)

    def vocabulary_id(self) -> str:
        """Return a fingerprint of the vocabulary and n-gram range."""
        return hashlib.sha256(
            repr((self.ngram_range, self.terms.to_pylist())).encode()
        ).hexdigest()

    def to_weights(self) -> pa.Table:
        """Return the weights table in the format that ``from_weights`` reads."""
        return pa.table(
            {
                "term": pa.concat_arrays(
                    [pa.array([INTERCEPT], self.terms.type), self.terms]
                ),
                "idf": np.append(0.0, self.idf),
                "coef": np.append(self.intercept, self.coef),
            }
        )

    def rescaled(self, slope: float, offset: float) -> "Classifier":
        """Return a copy whose margin is ``slope * margin + offset``."""
        return replace(
            self,
            coef=self.coef * slope,
            kernel_coef=self.kernel_coef * slope,
            intercept=self.intercept * slope + offset,
        )

    def margins(self, counts: SparseRows) -> np.ndarray:
        """Compute margins for a batch of term counts. Identical rows get identical margins."""
        vectors = counts.tfidf(self.idf)
        if self.kernel is None:
            return self.intercept + vectors.dot(self.coef)
        return self.intercept + self.kernel.dot(vectors, self.coef, self.kernel_coef)

    def margin_of_silence(self) -> float:
        """Return the margin of a text with no in-vocabulary terms."""
        empty_indices = np.empty(0, np.int64)
        return float(self.margins(SparseRows.count(1, empty_indices, empty_indices))[0])

    def margin(self, entries: Column, vocabulary: pa.Array | None = None) -> Column:
        """Compute each row's margin. ``entries`` may be indexed by a larger ``vocabulary``."""
        column_mapping = vocabulary_indices(
            self.terms, self.terms if vocabulary is None else vocabulary
        )
        stripped_model = replace(self, terms=pa.array([], pa.string()))

        def margin(entry_lists: pa.Array) -> pa.Array:
            counts = SparseRows.from_entries(entry_lists).renumbered(column_mapping)
            return pa.array(stripped_model.margins(counts))

        return arrow_udf(margin, "double")(entries)


def joint_vocabulary(vocabularies: Sequence[pa.Array]) -> pa.Array:
    """Return the union of several vocabularies, in code point order."""
    return pc.unique(pa.concat_arrays(vocabularies)).sort()


def margins_by_name(
    models: Mapping[str, Classifier], entries: Column, vocabulary: pa.Array
) -> Column:
    """Return a map column of model name to margin, for entries indexed by a joint vocabulary."""
    model_mappings = [
        (model, vocabulary_indices(model.terms, vocabulary))
        for model in models.values()
    ]

    def margins(entry_lists: pa.Array) -> pa.Array:
        counts = SparseRows.from_entries(entry_lists)
        margin_matrix = np.column_stack(
            [
                model.margins(counts.renumbered(mapping))
                for model, mapping in model_mappings
            ]
        )
        offsets = np.arange(
            0, margin_matrix.size + 1, len(model_mappings), dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, margin_matrix.ravel())

    return map_from_arrays(
        lit(list(models)), arrow_udf(margins, "array<double>")(entries)
    )


def chosen_margin(
    models: Mapping[int, Classifier],
    model_key: Column,
    entries: Column,
    vocabulary: pa.Array,
) -> Column:
    """Compute each row's margin with the model for its ``model_key``. Models must share terms."""
    column_mapping = vocabulary_indices(next(iter(models.values())).terms, vocabulary)
    empty_terms = pa.array([], pa.string())
    stripped_models = {
        key: replace(model, terms=empty_terms) for key, model in models.items()
    }

    def margin(model_keys: pa.Array, entry_lists: pa.Array) -> pa.Array:
        margins = np.zeros(len(model_keys))
        for key, model in stripped_models.items():
            mask = model_keys.to_numpy() == key
            counts = SparseRows.from_entries(entry_lists.filter(mask))
            margins[mask] = model.margins(counts.renumbered(column_mapping))
        return pa.array(margins)

    return arrow_udf(margin, "double")(model_key, entries)


@dataclass(frozen=True)
class OversizedModel:
    """A linear model too large to broadcast. Weights stay in a DataFrame and scoring uses joins."""

    weights: DataFrame
    num_terms: int
    intercept: float
    ngram_range: NgramRange = UNIGRAMS_AND_BIGRAMS
    kernel = None

    def vocabulary_id(self) -> str:
        """Return a fingerprint of the vocabulary and n-gram range."""
        return f"{self.ngram_range}/{self.weights.agg(bit_xor(xxhash64('term'))).first()[0]}"

    def margin_of_silence(self) -> float:
        """Return the margin of a text with no in-vocabulary terms."""
        return self.intercept


Model = Classifier | OversizedModel
