"""Evaluation of the stored models against the current labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from botsift.functions.numeric import sigmoid
from botsift.models.serving import load_alias
from botsift.operators import metrics, scoring
from botsift.operators.calibration import calibration_report
from botsift.operators.documents import Documents
from botsift.operators.labels import class_counts
from botsift.operators.skew import salted_join
from botsift.schemas import PROBABILITY_COL, SPEAKER_KEYS
from botsift.session import union_all
from botsift.settings import UNIGRAMS_AND_BIGRAMS
from botsift.sources.corpus import TableCorpus
from botsift.sources.tables import read_table
from botsift.sources.tracking import TrackingStore
from botsift.storage import materialize


def _stored_model_margins(spark: SparkSession, data: str) -> DataFrame:
    corpus = TableCorpus(spark, data)
    labelled_docs = Documents.of_speakers(
        corpus.messages("train"), speakers=class_counts(corpus.labels())
    )
    margins = scoring.compute_margins_by_model(
        labelled_docs, read_table(spark, data, "model_weights")
    )
    return margins.select("source", "margin", "bots", "humans")


def evaluation_report(spark: SparkSession, data: str) -> DataFrame:
    """Report count, log loss, accuracy, exact ROC AUC and F1 per model, overall and by class."""
    predictions = scoring.with_probability(_stored_model_margins(spark, data))
    return metrics.classification_report(
        metrics.with_class_subsets(predictions), ["source", "subset"]
    )


def calibration_table(spark: SparkSession, data: str) -> DataFrame:
    """Compare each stored model's mean probability with the observed bot rate in ten bins."""
    predictions = scoring.with_probability(_stored_model_margins(spark, data))
    return metrics.calibration_table(predictions, ["source"])


def sigmoid_calibration(spark: SparkSession, data: str) -> DataFrame:
    """Fit a sigmoid calibration for each stored model and report the log loss improvement."""
    margins = materialize(_stored_model_margins(spark, data), "margins")
    return calibration_report(margins, "source")


def threshold_metrics(
    spark: SparkSession, data: str, store: str | None = None
) -> DataFrame:
    """Compute the champion's confusion matrix, accuracy and F1 at thresholds in 1% steps."""
    corpus = TableCorpus(spark, data)
    model = load_alias(TrackingStore(spark, data, store)).model
    label_counts = class_counts(corpus.labels())
    predictions = scoring.score_documents(
        corpus.messages("train"), model, speakers=label_counts
    )
    return metrics.threshold_metrics(predictions)


def message_level_evaluation(
    spark: SparkSession, data: str, store: str | None = None
) -> DataFrame:
    """Evaluate the champion on documents, single messages and per-speaker mean message scores."""
    corpus = TableCorpus(spark, data)
    model = load_alias(TrackingStore(spark, data, store)).model
    messages = corpus.messages("train")
    label_counts = class_counts(corpus.labels())
    # The "message" and "mean" grains share this aggregate, so each text is scored only once.
    message_scores = (
        scoring.score_texts(salted_join(messages, label_counts, SPEAKER_KEYS), model)
        .groupBy(*label_counts.columns, PROBABILITY_COL)
        .agg(F.count("*").alias("times"))
    )
    count = col("times")
    predictions_by_grain = {
        "document": scoring.score_documents(messages, model, speakers=label_counts),
        "message": message_scores.withColumns(
            {name: col(name) * count for name in ("bots", "humans")}
        ),
        "mean": message_scores.groupBy(label_counts.columns).agg(
            (F.sum(col(PROBABILITY_COL) * count) / F.sum(count)).alias(PROBABILITY_COL)
        ),
    }
    predictions = union_all(
        df.select(lit(grain).alias("grain"), PROBABILITY_COL, "bots", "humans")
        for grain, df in predictions_by_grain.items()
    )
    report = metrics.classification_report(predictions, ["grain"])
    return report.withColumnRenamed("num_dialogs", "num_cases")


def roc_auc_approx(
    spark: SparkSession, data: str, tolerance: float = 0.002
) -> DataFrame:
    """Estimate each stored model's ROC AUC over all labelled messages, within ``tolerance``."""
    label_counts = class_counts(read_table(spark, data, "train_labels"))
    messages = salted_join(
        TableCorpus(spark, data).messages("train"), label_counts, SPEAKER_KEYS
    )
    texts = messages.groupBy("text").agg(
        *[F.sum(name).alias(name) for name in ("bots", "humans")]
    )
    weights = read_table(spark, data, "model_weights")
    margins = scoring.compute_margins_by_model(
        scoring.as_documents(texts, UNIGRAMS_AND_BIGRAMS), weights
    )
    # Messages with no in-vocabulary terms all get the same intercept-only probability.
    intercept_probability = sigmoid(col("coef")).alias("blind")
    models = scoring.intercepts(weights, ["source"]).select(
        "source", intercept_probability
    )
    predictions = scoring.with_probability(margins).join(models, "source")
    auc_estimates = metrics.approximate_roc_auc(
        predictions, ["source"], tolerance, col("blind")
    )
    report = models.select("source").join(auc_estimates, "source", "left").fillna(0)
    return report.toDF(
        "source", "num_bot_messages", "num_human_messages", "approx_roc_auc"
    )
