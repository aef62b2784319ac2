"""Single-classifier training jobs and the end-to-end pipeline from labels to a submission."""

import operator
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, least, lit, substring_index

from botsift.functions.numeric import EPSILON, sigmoid
from botsift.models.classifier import Classifier
from botsift.models.matrix import TrainingData, prepare_training_data
from botsift.models.serving import load_alias, register_model, set_alias
from botsift.models.store import save_model
from botsift.models.training import fit_calibrated, fit_classifier, fit_model
from botsift.operators.contexts import score_contexts
from botsift.operators.metrics import METRICS, classification_report
from botsift.operators.registry import CHAMPION
from botsift.operators.scoring import (
    score_documents,
    score_requests,
    score_texts,
    with_probability,
)
from botsift.operators.skew import salted_join
from botsift.operators.splits import class_sizes, assign_fold, stratified_splits
from botsift.plans.ingest import open_corpus, snapshot_from_objects
from botsift.schemas import LOG_ORDER, PROBABILITY_COL, SPEAKER_KEYS
from botsift.session import map_concurrently, create_local_dataframe, union_all
from botsift.settings import EXPERIMENT, SEED, Consensus, Features, Learner, NgramRange
from botsift.sources.corpus import Corpus, SnapshotCorpus, TableCorpus
from botsift.sources.csv_files import write_submission
from botsift.sources.tables import ParquetTableStore, read_table, get_results_store
from botsift.sources.tracking import Run, TrackingStore
from botsift.storage import materialize

SINGLE_FIT_MODEL = "model"

_SCORED_TEXTS = ("message", "context", "fitted")


def _materialize_examples(
    corpus: Corpus, consensus: Consensus = Consensus()
) -> DataFrame:
    return materialize(
        corpus.examples(consensus).select(*corpus.keys, "is_bot"), "examples"
    )


def _split_examples(corpus: Corpus, consensus: Consensus = Consensus()) -> DataFrame:
    return materialize(
        stratified_splits(_materialize_examples(corpus, consensus), keys=corpus.keys),
        "split",
    )


def _is_train_split() -> Column:
    return col("split") == "train"


def _clip_probability(probability: Column) -> Column:
    return greatest(least(probability, lit(1 - EPSILON)), lit(EPSILON))


def _join_example_margins(examples: DataFrame, margins: DataFrame) -> DataFrame:
    return salted_join(
        examples, margins.select(*examples.columns, "margin"), examples.columns
    )


def evaluate_splits(
    training_data: TrainingData, model: Classifier, split: str = "split"
) -> dict:
    """Return the model's ten metrics for each split, with keys such as ``val_logloss``."""
    scored = with_probability(training_data.with_margins(model, col(split).isNotNull()))
    report_rows = classification_report(scored, [split]).collect()
    return {
        f"{row[split]}_{metric}": row[metric]
        for row in report_rows
        for metric in METRICS
    }


def _fit_coefficients(
    spark: SparkSession, data: str, learner: Learner, features: Features
) -> DataFrame:
    corpus = TableCorpus(spark, data)
    (training_data,) = prepare_training_data(
        corpus, _materialize_examples(corpus), [(lit(True), features)]
    )
    return spark.createDataFrame(fit_classifier(training_data, learner).to_weights())


def logreg_train(
    spark: SparkSession, data: str, c: float = 1.0, features: Features = Features()
) -> DataFrame:
    """Fit class-balanced logistic regression on the training set and return its coefficients."""
    weights = _fit_coefficients(spark, data, Learner("logreg", c), features)
    return weights.withColumn("odds_ratio", exp("coef"))


def linear_svc_train(
    spark: SparkSession, data: str, c: float = 1.0, features: Features = Features()
) -> DataFrame:
    """Fit a class-balanced linear support vector classifier and return its coefficients."""
    return _fit_coefficients(spark, data, Learner("svc", c, kernel="linear"), features)


def _prepare_holdout_data(
    spark: SparkSession, data: str, features: Features
) -> tuple[DataFrame, TrainingData]:
    corpus = TableCorpus(spark, data)
    examples = _split_examples(corpus)
    return (
        examples,
        prepare_training_data(corpus, examples, [(_is_train_split(), features)])[0],
    )


def svc_train(
    spark: SparkSession,
    data: str,
    learner: Learner = Learner("svc"),
    features: Features = Features(),
) -> DataFrame:
    """Fit an RBF-kernel classifier on the train split and return the margin of every example."""
    examples, training_data = _prepare_holdout_data(spark, data, features)
    return _join_example_margins(
        examples, training_data.with_margins(fit_classifier(training_data, learner))
    )


def svc_calibrate(
    spark: SparkSession,
    data: str,
    learner: Learner = Learner("svc"),
    features: Features = Features(),
) -> DataFrame:
    """Return the ``svc_train`` margins with probabilities calibrated on out-of-fold margins."""
    examples, training_data = _prepare_holdout_data(spark, data, features)
    classifier, calibration = fit_calibrated(training_data, learner)
    probability = sigmoid(calibration.slope * col("margin") + calibration.offset)
    margins = _join_example_margins(examples, training_data.with_margins(classifier))
    return margins.withColumn(PROBABILITY_COL, _clip_probability(probability))


def svc_champion_serve(
    spark: SparkSession,
    data: str,
    store: str | None = None,
    learner: Learner = Learner("svc"),
    features: Features = Features(),
) -> DataFrame:
    """Promote the ``svc_calibrate`` model to champion, reload it and score the message log.

    Each message is scored individually and in its sender's context. A sender's last message also
    gets ``fitted_probability``: the score of the full context from the model before it was saved.
    """
    tracking = TrackingStore(spark, data, store)
    model_name = f"model-{learner.model_class}"
    fitted_model = fit_model(_prepare_holdout_data(spark, data, features)[1], learner)
    model_path = f"{tracking.folder}/models/{uuid.uuid4().hex}"
    save_model(spark, fitted_model, model_path)
    set_alias(
        tracking, model_name, CHAMPION, register_model(tracking, model_name, model_path)
    )
    champion = load_alias(tracking, model_name, CHAMPION)

    message_log = read_table(spark, data, "message_log")
    probability = _clip_probability(col(PROBABILITY_COL))
    join_keys = [*SPEAKER_KEYS, "num_messages"]
    message_scores = score_texts(message_log, champion.model).select(
        "id", probability.alias("message_probability")
    )
    context_scores = score_contexts(message_log, champion.model).withColumn(
        "context_probability", probability
    )
    document_scores = score_documents(message_log, fitted_model, order=LOG_ORDER)
    return (
        context_scores.join(
            document_scores.withColumn("fitted_probability", probability),
            join_keys,
            "left",
        )
        .join(message_scores, "id")
        .withColumn("version", lit(champion.version).cast("bigint"))
        .select(
            "id",
            "version",
            "num_messages",
            *(f"{prefix}_probability" for prefix in _SCORED_TEXTS),
        )
    )


def logreg_cross_validate(
    spark: SparkSession,
    data: str,
    folds: int = 5,
    seed: int = SEED,
    features: Features = Features(),
) -> DataFrame:
    """Return out-of-fold scores. Folds are grouped by dialog and each fits its own vocabulary."""
    corpus = TableCorpus(spark, data)
    examples = _materialize_examples(corpus).withColumn(
        "fold", assign_fold(["dialog_id"], folds, seed)
    )
    selections = [(col("fold") != fold, features) for fold in range(folds)]

    def score_held_out_fold(training_data: TrainingData) -> DataFrame:
        return training_data.with_margins(
            fit_classifier(training_data), ~training_data.is_training
        )

    datasets = prepare_training_data(corpus, examples, selections)
    margins = union_all(map_concurrently(spark, score_held_out_fold, datasets))
    return with_probability(_join_example_margins(examples, margins))


def logreg_settings_search(
    spark: SparkSession,
    data: str,
    store: str | None = None,
    strengths: Sequence[float] = (0.1, 1.0, 10.0),
    ngram_ranges: Sequence[NgramRange] = ((1, 1), (1, 2)),
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Grid-search C and the n-gram range on one holdout split, logging each trial as a run."""
    tracking = TrackingStore(spark, data, store)
    corpus = TableCorpus(spark, data)
    examples = _split_examples(corpus)
    selections = [
        (_is_train_split(), Features(ngram_range=ngram_range))
        for ngram_range in ngram_ranges
    ]

    def run_trial(trial: tuple[TrainingData, Learner]) -> Run:
        training_data, learner = trial
        params = (
            Consensus().as_params()
            | learner.as_params()
            | training_data.features.as_params()
        )
        run_name = f"logreg-ngram{training_data.features.ngram_label}-c{learner.c}"
        run = tracking.start_run(experiment, run_name, params)
        run.metrics = evaluate_splits(
            training_data, fit_classifier(training_data, learner)
        )
        return run

    datasets = prepare_training_data(corpus, examples, selections)
    trials = [
        (dataset, Learner(c=float(c)))
        for c in sorted(strengths)
        for dataset in datasets
    ]
    runs = map_concurrently(spark, run_trial, trials)
    tracking.log(runs)

    best_run = min(runs, key=lambda run: run.metrics["val_logloss"])
    rows = [
        (
            training_data.features.ngram_label,
            learner.c,
            *map(run.metrics.get, ("train_num_dialogs", "val_num_dialogs")),
            training_data.vocabulary.num_rows,
            *map(run.metrics.get, ("train_logloss", "val_logloss", "val_roc_auc")),
            run is best_run,
        )
        for (training_data, learner), run in zip(trials, runs, strict=True)
    ]
    schema = (
        "ngram string, c double, train_rows bigint, val_rows bigint, num_terms bigint, "
        "train_logloss double, val_logloss double, val_roc_auc double, is_best boolean"
    )
    return create_local_dataframe(spark, rows, schema)


def _write_submission(
    corpus: Corpus, model: Classifier, run: Run, artifacts: ParquetTableStore
) -> DataFrame:
    scored_requests = score_requests(
        corpus.requests(), corpus.messages("test"), model, corpus.keys
    )
    scores = scored_requests.select(
        *corpus.origin, "id", col(PROBABILITY_COL).alias("is_bot")
    )
    published_scores = artifacts.publish("scores", scores)
    run.tags["submission"] = f"{artifacts.folder}/submission.csv"
    write_submission(published_scores, run.tags["submission"])
    return published_scores


def fit_predict(
    spark: SparkSession,
    data: str,
    store: str | None = None,
    consensus: Consensus = Consensus(),
    learner: Learner = Learner(),
    features: Features = Features(),
    experiment: str = EXPERIMENT,
    source: str = "bundles",
) -> DataFrame:
    """Build a submission from raw bundles: evaluate on a holdout, refit on all labels and score.

    The run logs its params and ten metrics. Its artifacts are ``submission.csv`` and the refitted
    model, which is registered as the next version of 'model'. ``source`` may also be 'tables' or
    'snapshot'.
    """
    tracking = TrackingStore(spark, data, store)
    params = consensus.as_params() | learner.as_params() | features.as_params()
    run = tracking.start_run(experiment, f"tfidf_{learner.model_class}", params)
    artifacts = ParquetTableStore(spark, run.artifact_uri)
    corpus = open_corpus(source, data, artifacts)
    examples = _split_examples(corpus, consensus)
    selections = [(_is_train_split(), features), (lit(True), features)]
    train_split_data, full_data = prepare_training_data(corpus, examples, selections)

    def evaluate() -> dict:
        return evaluate_splits(train_split_data, fit_model(train_split_data, learner))

    def refit_and_submit() -> DataFrame:
        model = fit_model(full_data, learner)
        submit = partial(_write_submission, corpus, model, run, artifacts)
        save = partial(save_model, spark, model, run.model_folder)
        return map_concurrently(spark, operator.call, [submit, save])[0]

    create_table_steps = [
        table.create for table in (tracking.runs, tracking.metrics, tracking.versions)
    ]
    steps = [evaluate, refit_and_submit, *create_table_steps]
    run.metrics, scores, *_ = map_concurrently(spark, operator.call, steps)
    tracking.log([run])
    register_model(tracking, SINGLE_FIT_MODEL, run.model_folder, run.run_id)
    return scores


def fit_predict_tables(
    spark: SparkSession,
    data: str,
    store: str | None = None,
    consensus: Consensus = Consensus(),
    learner: Learner = Learner(),
    features: Features = Features(),
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Run ``fit_predict`` on the flat tables to build a submission."""
    return fit_predict(
        spark, data, store, consensus, learner, features, experiment, "tables"
    )


def snapshot_fit_predict(
    spark: SparkSession,
    data: str | None,
    snapshot: str | None = None,
    store: str | None = None,
    consensus: Consensus = Consensus(),
    learner: Learner = Learner(),
    features: Features = Features(),
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Run ``fit_predict`` on the five tables in ``snapshot`` to build a submission.

    If ``data`` is given, its unbundled files are ingested into the snapshot first. Each output row
    includes its ``batch``, the training row count and the number of those rows labeled as bots.
    """
    snapshot_store = get_results_store(spark, snapshot)
    if data:
        snapshot_from_objects(spark, data, snapshot_store.folder)
    settings = (consensus, learner, features, experiment)
    scores = fit_predict(
        spark, snapshot_store.folder, store, *settings, source="snapshot"
    )
    (class_counts,) = class_sizes(
        SnapshotCorpus(snapshot_store).examples(consensus), [lit(True)]
    )
    return scores.select(
        substring_index("path", "/", -1).alias("batch"),
        "id",
        lit(class_counts.rows).cast("bigint").alias("num_rows"),
        lit(class_counts.bots).cast("bigint").alias("num_bots"),
        "is_bot",
    )
