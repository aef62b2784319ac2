"""Test fitted models against exact reference solutions, and the jobs that use those models."""

import random
import threading
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from botsift.errors import UntrainableError
from botsift.functions.sparse import SparseRows
from botsift.models import kernel as kernels
from botsift.models import training as fitting
from botsift.models.kernel import RadialKernel, scale_gamma
from botsift.models.matrix import prepare_training_data
from botsift.models.serving import load_alias
from botsift.operators.scoring import score_requests, score_texts
from botsift.plans import preparation_sql, training
from botsift.schemas import SPEAKER_KEYS
from botsift.session import map_concurrently
from botsift.settings import Features, Learner
from botsift.sources.corpus import TableCorpus
from botsift.sources.tracking import TrackingStore
from tests import exact_models as exact
from tests import file_readers as plain
from tests.support import (
    assert_same_rows,
    append_input_files,
    run_sql,
    read_sample_table,
)


@pytest.fixture(scope="module")
def training_set(data):
    return run_sql(data, preparation_sql.TRAINING_SET).to_pandas()


def join_texts(result_df, training_set):
    assert_same_rows(
        result_df.select(*SPEAKER_KEYS, "is_bot"),
        training_set[[*SPEAKER_KEYS, "is_bot"]].itertuples(index=False),
    )
    return result_df.toPandas().merge(
        training_set[[*SPEAKER_KEYS, "text_concat"]].drop_duplicates()
    )


def write_corpus(data_dir, texts, labels):
    return append_input_files(
        data_dir,
        dialog_messages=[
            (f"d{i}", "train", 0, 0, "0", text) for i, text in enumerate(texts)
        ],
        train_labels=[(f"d{i}", 0, is_bot, 1, 1.0) for i, is_bot in enumerate(labels)],
    )


def test_logistic_regression_matches_exact_solution(spark, data, training_set):
    texts = training_set.text_concat
    labels = training_set.is_bot.to_numpy()
    vectorize = exact.Vectorizer.fit(texts)
    coef, intercept = exact.fit_logistic_regression(
        vectorize(texts), labels, exact.compute_balanced_weights(labels)
    )
    weights = training.logreg_train(spark, data).toPandas().set_index("term")
    assert list(weights.index) == ["(intercept)", *vectorize.terms]
    np.testing.assert_allclose(weights.idf, [0, *vectorize.idf])
    np.testing.assert_allclose(
        weights.odds_ratio, np.exp([intercept, *coef]), rtol=1e-3
    )


@pytest.mark.parametrize("kind", ["sample", "separable", "one label repeated"])
def test_linear_svc_objective_is_within_one_percent_of_optimum(
    spark, training_set, tmp_path, kind
):
    texts = training_set.text_concat.to_numpy()
    labels = training_set.is_bot.to_numpy()
    if kind == "separable":
        texts = texts + np.where(labels, " beep boop", " hi folks")
    data = write_corpus(tmp_path, texts, labels)
    if kind == "one label repeated":
        append_input_files(data, train_labels=[("d0", 0, labels[0], 1, 1.0)] * 700)
        texts = np.append(texts, [texts[0]] * 700)
        labels = np.append(labels, [labels[0]] * 700)
    x = exact.Vectorizer.fit(texts)(texts)
    intercept, *coef = training.linear_svc_train(spark, data).toPandas().coef
    hinge_loss = np.maximum(0, 1 - (2 * labels - 1) * (x @ coef + intercept))
    objective = (
        np.dot(coef, coef) / 2 + exact.compute_balanced_weights(labels) @ hinge_loss
    )
    assert objective <= 1.01 * exact.solve_svm_dual(x @ x.T, labels)[1]


def test_calibrated_svc_approximates_exact_kernel_svm(
    spark, data, training_set, monkeypatch
):
    gammas = []

    def scale_gamma_spy(*moments):
        gammas.append(scale_gamma(*moments))
        return gammas[-1]

    monkeypatch.setattr(fitting, "scale_gamma", scale_gamma_spy)
    rows = join_texts(training.svc_calibrate(spark, data), training_set)
    train = rows[rows.split == "train"]
    val = rows[rows.split == "val"]
    vectorize = exact.Vectorizer.fit(train.text_concat)
    x = vectorize(train.text_concat)
    gamma = 1 / (x.shape[1] * x.var())
    dual_coef, _ = exact.solve_svm_dual(
        exact.rbf_kernel(x, x, gamma), train.is_bot.to_numpy()
    )
    exact_margins = exact.rbf_kernel(vectorize(val.text_concat), x, gamma) @ dual_coef

    assert gammas == pytest.approx([gamma])
    assert (
        exact.roc_auc(val.margin, val.is_bot)
        > exact.roc_auc(exact_margins, val.is_bot) - 0.02
    )
    assert np.corrcoef(val.margin, exact_margins)[0, 1] > 0.99
    assert (rows.groupby("text_concat").margin.nunique() == 1).all()
    log_odds = np.log(rows.is_bot_probability / (1 - rows.is_bot_probability))
    assert np.corrcoef(log_odds, rows.margin)[0, 1] == pytest.approx(1)
    log_losses = [
        -np.log(np.where(val.is_bot, p, 1 - p)).mean()
        for p in (val.is_bot_probability, train.is_bot.mean())
    ]
    assert log_losses[0] < log_losses[1] - 0.1


def test_calibration_is_fitted_out_of_fold_without_validation_leakage(spark, tmp_path):
    # Synthetic texts with random labels. The classifier overfits the training set and has no
    # predictive power on unseen rows.
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(8)) for _ in range(500)]
    labels = [rng.randrange(2) for _ in texts]

    def run_calibration(subdir):
        result_df = training.svc_calibrate(
            spark, write_corpus(tmp_path / subdir, texts, labels)
        )
        return result_df.toPandas().set_index("dialog_id").sort_index()

    first_run = run_calibration("first")
    train = first_run[first_run.split == "train"]
    assert exact.roc_auc(train.margin, train.is_bot) > 0.99
    assert train.is_bot_probability.between(0.25, 0.75).all()

    for dialog_id in first_run.index[first_run.split == "val"]:
        texts[int(dialog_id[1:])] = "something else entirely"
    second_run = run_calibration("second").loc[train.index]
    np.testing.assert_allclose(
        second_run.is_bot_probability, train.is_bot_probability, atol=1e-4
    )


def test_rbf_kernel_learns_xor_but_linear_kernel_does_not(spark, tmp_path):
    # Synthetic XOR dataset: a bot uses exactly one of the two marker words.
    rng = random.Random(4)
    flags = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(600)]
    texts = [
        f"{'red' if a else 'blue'} w{i} {'cat' if b else 'dog'} v{i} noise{rng.randrange(3)}"
        for i, (a, b) in enumerate(flags)
    ]
    data = write_corpus(tmp_path, texts, [int(a != b) for a, b in flags])

    def compute_val_auc(kernel):
        val = training.svc_train(spark, data, Learner("svc", kernel=kernel)).where(
            "split = 'val'"
        )
        return exact.roc_auc(
            *zip(*val.select("margin", "is_bot").collect(), strict=True)
        )

    assert compute_val_auc("rbf") > 0.99 and compute_val_auc("linear") < 0.7


@pytest.mark.parametrize("num_landmarks", [5, 30])
def test_kernel_approximation_is_exact_at_landmarks(num_landmarks, monkeypatch):
    monkeypatch.setattr(kernels, "_NEGLIGIBLE", 0)
    monkeypatch.setattr(kernels, "_ROWS_PER_STEP", 7)
    rng, gamma = np.random.default_rng(5), 0.7
    x = rng.random((30, 40)) * (rng.random((30, 40)) < 0.2) / 2
    x[3], x[20] = 0, x[0]
    vectors = SparseRows(len(x), *np.nonzero(x), x[np.nonzero(x)])
    kernel = RadialKernel(gamma, vectors.slice(0, num_landmarks))
    sparse_features = kernel.features(vectors, 40, kernel.whitening())
    features = np.zeros((30, 40 + kernel.num_extra_features))
    features[sparse_features.rows, sparse_features.columns] = sparse_features.values

    residual = exact.rbf_kernel(x, x, gamma) - features @ features.T
    np.testing.assert_allclose(residual[:num_landmarks], 0, atol=1e-5)
    assert np.linalg.eigvalsh(residual).min() > -1e-5
    coef = rng.normal(size=features.shape[1])
    whitened = np.append(coef[40], kernel.whitening() @ coef[41:])
    np.testing.assert_allclose(
        kernel.dot(vectors, coef[:40], whitened), features @ coef, atol=1e-4
    )


def test_kernel_auc_is_close_to_exact_with_few_landmarks(spark, data, training_set):
    rows = join_texts(
        training.svc_train(spark, data, Learner("svc", landmarks=16)), training_set
    )
    train = rows[rows.split == "train"]
    val = rows[rows.split == "val"]
    vectorize = exact.Vectorizer.fit(train.text_concat)
    x = vectorize(train.text_concat)
    gamma = 1 / (x.shape[1] * x.var())
    dual_coef, _ = exact.solve_svm_dual(
        exact.rbf_kernel(x, x, gamma), train.is_bot.to_numpy()
    )
    exact_margins = exact.rbf_kernel(vectorize(val.text_concat), x, gamma) @ dual_coef
    assert (
        exact.roc_auc(val.margin, val.is_bot)
        > exact.roc_auc(exact_margins, val.is_bot) - 0.03
    )


def test_calibration_folds_use_same_max_iter_as_full_fit(
    spark, small_data, monkeypatch
):
    max_iters = []
    original_fit = fitting.LogisticRegression.fit

    def fit_spy(estimator, df):
        max_iters.append(estimator.getMaxIter())
        return original_fit(estimator, df)

    monkeypatch.setattr(fitting.LogisticRegression, "fit", fit_spy)
    training.svc_calibrate(spark, small_data, Learner("svc", max_iter=321))
    assert max_iters == [321] * 6


def test_kernel_champion_context_scores_match_concatenated_text_scores(
    spark, small_data, tmp_path
):
    rows = (
        training.svc_champion_serve(spark, small_data, str(tmp_path))
        .toPandas()
        .set_index("id")
    )
    champion = load_alias(TrackingStore(spark, folder=str(tmp_path)), "model-svc")
    assert set(rows.version) == {champion.version} and champion.model.kernel

    log = (
        read_sample_table(small_data, "message_log")
        .to_pandas()
        .sort_values(["created_at", "id"])
    )
    log["text"] = log.groupby(list(SPEAKER_KEYS)).text.transform(
        lambda msgs: (msgs + " ").cumsum()
    )
    rescored = score_texts(
        spark.createDataFrame(log[["id", "text"]]), champion.model
    ).drop("text")
    assert_same_rows(rescored, rows.context_probability.items())
    first_msgs = rows[rows.num_messages == 1]
    last_msgs = rows.dropna()
    assert set(last_msgs.index) == set(log.groupby(list(SPEAKER_KEYS)).id.last())
    np.testing.assert_allclose(
        first_msgs.message_probability, first_msgs.context_probability
    )
    np.testing.assert_allclose(
        last_msgs.fitted_probability, last_msgs.context_probability
    )


@pytest.mark.parametrize(
    ("texts", "labels"), [(["hi hi"] * 2, [1, 1]), (["one", "two"], [0, 1])]
)
def test_training_raises_on_single_class_or_empty_vocabulary(
    spark, tmp_path, texts, labels
):
    with pytest.raises(UntrainableError):
        training.logreg_train(spark, write_corpus(tmp_path, texts, labels))


def test_cross_validation_does_not_leak_dialogs_across_folds(
    spark, small_data, any_group_size
):
    training_set = run_sql(small_data, preparation_sql.TRAINING_SET).to_pandas()
    rows = join_texts(training.logreg_cross_validate(spark, small_data), training_set)
    assert (rows.groupby("dialog_id").fold.nunique() == 1).all()
    for fold in range(5):
        train = rows[rows.fold != fold]
        val = rows[rows.fold == fold]
        expected = exact.predict_logistic_probabilities(
            train.text_concat, train.is_bot, val.text_concat
        )
        np.testing.assert_allclose(val.is_bot_probability, expected, rtol=1e-3)


def test_hyperparameter_search_selects_best_model_and_logs_runs(spark, data, tmp_path):
    rows = training.logreg_settings_search(spark, data, str(tmp_path)).toPandas()
    assert len(rows) == 6 and list(rows.index[rows.is_best]) == [
        rows.val_logloss.idxmin()
    ]
    assert rows[rows.is_best].val_roc_auc.item() > 0.7
    for _, ngram_group in rows.sort_values("c").groupby("ngram"):
        assert ngram_group.train_logloss.is_monotonic_decreasing
        assert ngram_group.num_terms.nunique() == 1
    assert rows.groupby("ngram").num_terms.max().diff().iloc[1] > 0
    runs_df = TrackingStore(spark, folder=str(tmp_path)).runs.read()
    assert runs_df.where("run_name LIKE 'logreg-ngram%'").count() == 6


def compute_reference_scores(datasets):
    """Return the training labels and a (dataset, id, probability) tuple for each request."""
    training_rows, requests = [], []
    for name, tables in datasets.items():
        training_rows += plain.build_training_rows(tables)
        text_by_speaker = plain.concat_text_by_speaker(tables["test"])
        for record in tables["ytest"]:
            speaker_key = record["dialog_id"], plain.try_parse_int(
                record["participant_index"]
            )
            requests.append((name, record["ID"], text_by_speaker.get(speaker_key, "")))
    (names, ids, texts), (train_texts, labels) = zip(*requests, strict=True), zip(
        *training_rows, strict=True
    )
    return labels, zip(
        names,
        ids,
        exact.predict_logistic_probabilities(train_texts, labels, texts),
        strict=True,
    )


def test_fit_predict_on_bundles_matches_reference_scores(spark, data):
    _, expected = compute_reference_scores(plain.read_valid_bundles(data))
    assert_same_rows(training.fit_predict(spark, data), expected, 1e-3)


def test_snapshot_fit_predict_validates_labels_per_file(spark, data):
    labels, scores = compute_reference_scores(plain.read_unbundled_batches(data))
    expected = [
        (path.split("/")[1], id_, len(labels), sum(labels), p)
        for path, id_, p in scores
    ]
    assert_same_rows(training.snapshot_fit_predict(spark, data), expected, 1e-3)


def test_landmarks_are_indexed_once_for_all_batches(monkeypatch):
    calls, original = [], SparseRows.transposed
    monkeypatch.setattr(
        SparseRows, "transposed", lambda x: calls.append(x) or original(x)
    )
    vectors = SparseRows(4, np.arange(4), np.arange(4), np.ones(4))
    kernel = RadialKernel(0.5, vectors.slice(0, 2))
    margins = [
        kernel.dot(vectors.slice(i, 1), np.zeros(4), np.array([0, 1, 2]))
        for i in range(4)
    ]
    np.testing.assert_allclose(
        np.concatenate(margins), np.array([1, 2, 0, 0]) * (1 - 2 / np.e)
    )
    assert len(calls) == 1


def test_kernel_evaluates_only_pairs_that_share_a_term(monkeypatch):
    pair_counts, original_expm1 = [], np.expm1
    monkeypatch.setattr(
        np, "expm1", lambda x: pair_counts.append(x.size) or original_expm1(x)
    )
    vectors = SparseRows(50, np.arange(50), np.arange(50), np.ones(50))
    margins = RadialKernel(0.5, vectors.slice(0, 9)).dot(
        vectors, np.zeros(50), np.arange(10)
    )
    np.testing.assert_allclose(
        margins, np.pad(np.arange(1, 10), (0, 41)) * (1 - 2 / np.e)
    )
    assert sum(pair_counts) == 9


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
@pytest.mark.parametrize(("start", "length"), [(0, 5), (2, 2), (4, 1), (1, 0)])
def test_sparse_counts_serialization_round_trip(kind, start, length):
    counts = SparseRows(
        5, np.int64([1, 1, 3]), np.int32([0, 2**30, 7]), np.int64([2**40, 1, 3])
    )
    deserialized = SparseRows.from_entries(
        counts.as_bytes().cast(kind).slice(start, length)
    )
    np.testing.assert_equal(vars(deserialized), vars(counts.slice(start, length)))


def test_matrix_stores_each_document_as_one_binary_value(
    spark, tmp_path, any_group_size
):
    # Three synthetic speakers: one with many messages, one with a single message, one with no tokens.
    texts = [("d0", "aa bb")] * 8 + [("d1", "bb bb aa"), ("d2", "?")]
    messages = [
        (dialog_id, "train", i, i, "0", text)
        for i, (dialog_id, text) in enumerate(texts)
    ]
    labels = [(f"d{i}", 0, i & 1, 1, 1.0) for i in range(3)]
    corpus = TableCorpus(
        spark,
        append_input_files(tmp_path, dialog_messages=messages, train_labels=labels),
    )
    (data,) = prepare_training_data(
        corpus, corpus.examples(), [(lit(True), Features())]
    )
    assert dict(data.matrix.dtypes)["entries"] == "binary"
    entries = data.matrix.orderBy("dialog_id").toArrow()["entries"].combine_chunks()
    counts = SparseRows.from_entries(entries)
    terms = data.matrix_terms.take(counts.columns).to_pylist()
    assert (
        counts.offsets.tolist() == [0, 3, 6, 6] and terms == ["aa", "bb", "bb aa"] * 2
    )
    assert counts.values.tolist() == [8, 8, 7, 1, 2, 1]


def test_fits_run_sequentially_when_features_exceed_cache_capacity(
    spark, small_data, monkeypatch
):
    active_fits = []
    concurrency_levels = []
    original_fit = fitting.LogisticRegression.fit

    def fit_spy(estimator, df):
        active_fits.append(estimator)
        concurrency_levels.append(len(active_fits))
        model = original_fit(estimator, df)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(fitting.LogisticRegression, "fit", fit_spy)
    monkeypatch.setattr(fitting, "cache_capacity", lambda _: 1_000, raising=False)
    training.svc_calibrate(spark, small_data)
    assert concurrency_levels == [1] * 6


def test_small_fits_run_concurrently_after_large_fit_fails(spark):
    slots = fitting._get_fit_slots(spark.sparkContext)
    barrier = threading.Barrier(2, timeout=30)
    with pytest.raises(OSError), slots.taken(2**50):
        raise OSError

    def acquire_and_wait(size):
        with slots.taken(size):
            return barrier.wait()

    assert sorted(map_concurrently(spark, acquire_and_wait, [1_000, 1_000])) == [0, 1]
