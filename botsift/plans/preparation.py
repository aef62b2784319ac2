"""Preparation of documents, splits, class weights and TF-IDF features from messages and labels."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from botsift.operators import documents, messages, splits
from botsift.operators.documents import Documents
from botsift.operators.vocabulary import (
    approximate_vocabulary,
    fit_vocabularies,
    tfidf_weights,
)
from botsift.schemas import DATASET_SPEAKER_KEYS, SPEAKER_KEYS
from botsift.settings import SEED, UNIGRAMS_AND_BIGRAMS, Consensus, Features, NgramRange
from botsift.sources.corpus import TableCorpus
from botsift.sources.tables import read_table, get_results_store
from botsift.storage import materialize


def normalize_messages(
    spark: SparkSession, data: str, out: str | None = None, null_text: str = ""
) -> DataFrame:
    """Cast the message columns and fill nulls with defaults.

    Rows without an integer participant index are written to ``quarantined_messages`` under ``out``.
    """
    raw_messages = read_table(spark, data, "dialog_messages")
    get_results_store(spark, out).write(
        "quarantined_messages", messages.filter_invalid_participants(raw_messages)
    )
    columns = ("dataset", "dialog_id", "pos", "message", "participant_index", "text")
    return messages.normalize(raw_messages, null_text).select(*columns)


def participant_text(spark: SparkSession, data: str) -> DataFrame:
    """Concatenate messages into one document per dialog and participant."""
    normalized = messages.normalize(read_table(spark, data, "dialog_messages"))
    return documents.concatenate_messages(normalized, DATASET_SPEAKER_KEYS)


def training_set(
    spark: SparkSession, data: str, consensus: Consensus = Consensus()
) -> DataFrame:
    """Return one document per label that meets the vote and agreement thresholds."""
    corpus = TableCorpus(spark, data)
    labels = corpus.labels(consensus)
    texts = documents.concatenate_messages(corpus.messages("train"), wanted=labels)
    return documents.labelled_documents(texts, labels)


def scoring_set(spark: SparkSession, data: str) -> DataFrame:
    """Return one document per scoring request, empty if the participant has no messages."""
    corpus = TableCorpus(spark, data)
    texts = documents.concatenate_messages(
        corpus.messages("test"), wanted=corpus.requests()
    )
    return documents.requested_documents(texts, corpus.requests())


def split_plan(spark: SparkSession, data: str) -> DataFrame:
    """Return the validation set size and whether the split can be stratified."""
    return splits.split_plan(TableCorpus(spark, data).examples())


def _materialize_examples(spark: SparkSession, data: str) -> DataFrame:
    return materialize(
        TableCorpus(spark, data).examples().select(*SPEAKER_KEYS, "is_bot"), "examples"
    )


def stratified_split(spark: SparkSession, data: str, seed: int = SEED) -> DataFrame:
    """Assign each example to training or validation using a deterministic stratified split."""
    return splits.stratified_splits(_materialize_examples(spark, data), seed=seed)


def class_weights(spark: SparkSession, data: str) -> DataFrame:
    """Return each training row with a class weight that balances bots and humans."""
    return splits.with_class_weights(_materialize_examples(spark, data))


def ngram_counts(
    spark: SparkSession, data: str, ngram_range: NgramRange = UNIGRAMS_AND_BIGRAMS
) -> DataFrame:
    """Count the occurrences of each n-gram in each participant's document."""
    normalized = messages.normalize(read_table(spark, data, "dialog_messages"))
    counts = Documents.of_speakers(
        normalized, DATASET_SPEAKER_KEYS, ngram_range=ngram_range
    ).term_counts()
    return documents.drop_intercept(counts).drop("num_messages")


def _training_documents(
    spark: SparkSession, data: str, features: Features
) -> Documents:
    corpus = TableCorpus(spark, data)
    label_counts = (
        corpus.labels().groupBy(*SPEAKER_KEYS).agg(count("*").alias("copies"))
    )
    train_messages = corpus.messages("train")
    return Documents.of_speakers(
        train_messages, ngram_range=features.ngram_range, speakers=label_counts
    )


def _fit_vocabulary(train_docs: Documents, features: Features) -> pa.Table:
    return fit_vocabularies(train_docs.term_counts(), [("copies", features)])[0]


def vocabulary(
    spark: SparkSession, data: str, features: Features = Features()
) -> DataFrame:
    """Return the most frequent terms in the training set, with their index and IDF."""
    train_docs = _training_documents(spark, data, features)
    return spark.createDataFrame(_fit_vocabulary(train_docs, features))


def vocabulary_approx(
    spark: SparkSession, data: str, features: Features = Features()
) -> DataFrame:
    """Approximate ``vocabulary`` without shuffling every rare bigram."""
    counts = _training_documents(spark, data, features).term_counts()
    return approximate_vocabulary(counts, "copies", features)


def tfidf(spark: SparkSession, data: str, features: Features = Features()) -> DataFrame:
    """Compute each training document's L2-normalized TF-IDF, one row per in-vocabulary term."""
    train_docs = _training_documents(spark, data, features).counted()
    weights = tfidf_weights(train_docs, _fit_vocabulary(train_docs, features))
    return weights.select(*SPEAKER_KEYS, "term", "weight")


def tfidf_requests(
    spark: SparkSession, data: str, features: Features = Features()
) -> DataFrame:
    """Compute TF-IDF vectors for the scoring requests using the training vocabulary."""
    corpus = TableCorpus(spark, data)
    train_vocabulary = _fit_vocabulary(
        _training_documents(spark, data, features), features
    )
    test_messages = corpus.messages("test")
    speakers = corpus.requests().select(*SPEAKER_KEYS).distinct()
    test_docs = Documents.of_speakers(
        test_messages, ngram_range=features.ngram_range, speakers=speakers
    )
    return tfidf_weights(test_docs, train_vocabulary).drop("num_messages")
