"""Model scoring for individual texts, full documents and ongoing conversations.

Models small enough to load into memory are sent to the executors, so scoring needs no shuffle.
Larger models are joined to the documents' terms instead, with the same results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    sha2,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from botsift.functions.numeric import is_flagged, sigmoid, total
from botsift.functions.terms import Passage
from botsift.models.classifier import (
    Classifier,
    Model,
    joint_vocabulary,
    margins_by_name,
)
from botsift.models.store import all_models_if_small
from botsift.operators.documents import Documents
from botsift.operators.skew import salted_join
from botsift.schemas import DIALOG_ORDER, INTERCEPT, PROBABILITY_COL, SPEAKER_KEYS
from botsift.settings import BOT_THRESHOLD, NgramRange


def _is_intercept() -> Column:
    return col("term") == INTERCEPT


def intercepts(weights: DataFrame, model_keys: Sequence[str] = ()) -> DataFrame:
    """Return one intercept row per model in a weights table, with an IDF of 0."""
    return weights.groupBy(*model_keys).agg(
        lit(INTERCEPT).alias("term"),
        lit(0.0).alias("idf"),
        total(when(_is_intercept(), col("coef"))).alias("coef"),
    )


def _with_intercept_rows(
    weights: DataFrame, model_keys: Sequence[str] = ()
) -> DataFrame:
    return weights.filter(~_is_intercept()).unionByName(intercepts(weights, model_keys))


def weights_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return a model's weights for a join on ``term``, broadcast if the model is in memory."""
    if isinstance(model, Classifier):
        return broadcast(spark.createDataFrame(model.to_weights()))
    return _with_intercept_rows(model.weights)


def normalized_dot_product(dot_product: Column, squared_norm: Column) -> Column:
    """Divide a dot product by the vector's L2 norm, returning 0 for a zero vector."""
    return zeroifnull(try_divide(dot_product, sqrt(squared_norm)))


def _margins_by_join(
    documents: Documents, weights: DataFrame, *model_keys: str
) -> DataFrame:
    tfidf = col("term_count") * col("idf")
    intercept = F.sum(when(_is_intercept(), col("coef")))
    margin = intercept + normalized_dot_product(
        F.sum(tfidf * col("coef")), F.sum(tfidf * tfidf)
    )
    matched_terms = documents.term_counts().join(
        _with_intercept_rows(weights, model_keys), "term"
    )
    return matched_terms.groupBy(*documents.keys, *model_keys).agg(
        margin.alias("margin")
    )


def margins(documents: Documents, model: Model) -> DataFrame:
    """Compute each document's ``margin``."""
    if not isinstance(model, Classifier):
        return _margins_by_join(documents, model.weights)
    margin = model.margin(col("entries")).alias("margin")
    return documents.vectors(model.terms).select(*documents.keys, margin)


def compute_margins_by_model(documents: Documents, weights: DataFrame) -> DataFrame:
    """Compute each document's ``margin`` for every ``source`` in a weights table, in one pass."""
    models = all_models_if_small(weights)
    if not models:
        return _margins_by_join(documents, weights, "source")
    vocabulary = joint_vocabulary([model.terms for model in models.values()])
    by_source = explode(margins_by_name(models, col("entries"), vocabulary))
    vectors = documents.vectors(vocabulary)
    return vectors.select(*documents.keys, by_source.alias("source", "margin"))


def with_probability(df: DataFrame, output_col: str = PROBABILITY_COL) -> DataFrame:
    """Replace the ``margin`` column with a probability by applying the sigmoid."""
    return df.withColumn(output_col, sigmoid(col("margin"))).drop("margin")


def with_label(scored: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Add the ``predicted`` class, 1 for a bot."""
    return scored.withColumn(
        "predicted", is_flagged(col(PROBABILITY_COL), threshold).cast("int")
    )


def score_documents(
    messages: DataFrame,
    model: Model,
    keys: Sequence[str] = SPEAKER_KEYS,
    order: Sequence[str] = DIALOG_ORDER,
    speakers: DataFrame | None = None,
) -> DataFrame:
    """Return each speaker's ``num_messages`` and the bot probability for their full document."""
    documents = Documents.of_speakers(
        messages, keys, order, model.ngram_range, speakers
    )
    return with_probability(margins(documents, model))


def score_requests(
    requests: DataFrame,
    messages: DataFrame,
    model: Model,
    keys: Sequence[str] = SPEAKER_KEYS,
) -> DataFrame:
    """Score each request's participant. Participants with no messages are scored as empty text."""
    scores = score_documents(messages, model, keys).drop("num_messages")
    empty_text_score = sigmoid(lit(model.margin_of_silence()))
    joined = salted_join(requests, scores, keys, "left")
    return joined.withColumn(
        PROBABILITY_COL, coalesce(PROBABILITY_COL, empty_text_score)
    )


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("_digest", sha2(coalesce("text", lit("")), 256))


def as_documents(distinct_texts: DataFrame, ngram_range: NgramRange) -> Documents:
    """Treat each row's ``text`` as a document. Texts must be unique."""
    keyed = _with_digest(distinct_texts)
    return Documents(tuple(keyed.drop("text").columns), ngram_range, keyed)


def score_texts(
    df: DataFrame, model: Model, output_col: str = PROBABILITY_COL
) -> DataFrame:
    """Add the bot probability for each row's ``text``, scored independently."""
    if isinstance(model, Classifier):
        entries = Passage.of_text().entries(model.terms, model.ngram_range)
        return df.withColumn(output_col, sigmoid(model.margin(entries)))
    documents = as_documents(df.select("text").fillna("").distinct(), model.ngram_range)
    scores = with_probability(margins(documents, model), output_col)
    return salted_join(_with_digest(df), scores, ["_digest"]).drop("_digest")


def score_distinct_texts(df: DataFrame, model: Model) -> DataFrame:
    """Like ``score_texts``, but score each distinct text once and add its count as ``copies``."""
    df = df.fillna({"text": ""})
    text_counts = df.groupBy("text").agg(count("*").alias("copies"))
    return salted_join(df, score_texts(text_counts, model), ["text"])
