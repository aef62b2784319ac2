"""The document-term matrix shared by all model fits in a job."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
    when,
)

from botsift.errors import UntrainableError
from botsift.functions.numeric import total
from botsift.functions.terms import pack_entries
from botsift.models.classifier import Classifier, joint_vocabulary
from botsift.operators.documents import Documents
from botsift.operators.labels import class_indicators
from botsift.operators.splits import ClassSizes, class_sizes
from botsift.operators.vocabulary import fit_vocabularies
from botsift.schemas import DIALOG_ORDER
from botsift.session import map_concurrently
from botsift.settings import Features
from botsift.sources.corpus import Corpus
from botsift.storage import materialize


@dataclass(frozen=True)
class TrainingData:
    """Inputs for one fit: the shared matrix, a training row filter, and statistics of those rows.

    ``matrix`` has the example columns, the number of identical ``copies`` of each example (split
    into ``bots`` and ``humans``), and packed term-count ``entries`` indexed by ``matrix_terms``.
    """

    matrix: DataFrame
    matrix_terms: pa.Array
    keys: tuple[str, ...]
    is_training: Column
    sizes: ClassSizes
    features: Features
    vocabulary: pa.Table

    @property
    def terms(self) -> pa.Array:
        """The terms in this fit's vocabulary."""
        return self.vocabulary["term"].combine_chunks()

    def with_margins(
        self, classifier: Classifier, condition: Column | None = None
    ) -> DataFrame:
        """Return the matrix rows, optionally filtered, with ``margin`` in place of ``entries``."""
        df = self.matrix if condition is None else self.matrix.filter(condition)
        margin = classifier.margin(col("entries"), self.matrix_terms)
        return df.withColumn("margin", margin).drop("entries")


def prepare_training_data(
    corpus: Corpus, examples: DataFrame, fit_specs: Sequence[tuple[Column, Features]]
) -> list[TrainingData]:
    """Tokenise the examples' documents and count their terms once, for any number of fits.

    Each fit spec pairs a training row filter on ``examples`` with feature settings. Its vocabulary
    and class sizes come from those rows only, which prevents leakage from held-out rows.
    ``examples`` has one row per label of a participant with messages, and is read several times.
    """
    messages = corpus.messages("train")
    keys = corpus.keys
    training_filters = {
        f"in_{i}": is_training for i, (is_training, _) in enumerate(fit_specs)
    }
    class_counts = [
        F.sum(indicator).alias(name) for name, indicator in class_indicators().items()
    ]
    distinct_examples = examples.groupBy(examples.columns).agg(
        count("*").alias("copies"), *class_counts
    )
    # A speaker has at most one distinct example per class and side of the split. Attach them to
    # the document to avoid a second join.
    speakers = distinct_examples.groupBy(*keys).agg(
        sort_array(collect_list(struct(*distinct_examples.drop(*keys).columns))).alias(
            "examples"
        ),
        *(
            total(when(is_training, col("copies"))).alias(name)
            for name, is_training in training_filters.items()
        ),
    )
    ngram_lengths = [
        length for _, features in fit_specs for length in features.ngram_range
    ]

    def count_terms() -> Documents:
        ngram_range = (min(ngram_lengths), max(ngram_lengths))
        return Documents.of_speakers(
            messages, keys, DIALOG_ORDER, ngram_range, speakers
        ).counted()

    jobs = [
        partial(class_sizes, examples, list(training_filters.values())),
        count_terms,
    ]
    sizes, documents = map_concurrently(examples.sparkSession, operator.call, jobs)
    if not all(size.bots and size.humans for size in sizes):
        raise UntrainableError("training needs examples of both bots and humans")

    vocabulary_specs = [
        (name, features)
        for name, (_, features) in zip(training_filters, fit_specs, strict=True)
    ]
    vocabularies = fit_vocabularies(documents.term_counts(), vocabulary_specs)
    terms = joint_vocabulary(
        [vocabulary["term"].combine_chunks() for vocabulary in vocabularies]
    )
    vectors = documents.vectors(terms).select(
        *keys, "examples", pack_entries("entries").alias("entries")
    )
    matrix = materialize(vectors.select(*keys, inline("examples"), "entries"), "matrix")
    fits = zip(fit_specs, sizes, vocabularies, strict=True)
    return [
        TrainingData(matrix, terms, keys, is_training, size, features, vocabulary)
        for (is_training, features), size, vocabulary in fits
    ]
