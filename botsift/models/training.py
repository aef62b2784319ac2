"""Train logistic regression and support-vector classifiers with Spark ML.

Both minimise ``|coef|^2 / 2 + C * sum(weight * loss)``, with an unregularised intercept and
unscaled features.

Spark's ``LinearSVC`` stalls at the kink of the hinge loss, up to 3% above the minimum. So the loss
is smoothed to ``log(1 + exp(k (1 - y z))) / k`` for a large sharpness ``k`` (Zhang, Jin, Yang and
Hauptmann, 2003). That is a logistic loss on ``k z`` with the offset ``-k y``, which
``LogisticRegression`` fits when the offset is an extra feature whose coefficient is fixed at 1.
"""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    first,
    lit,
    unwrap_udt,
)
from pyspark.sql.types import StructField, StructType

from botsift.functions.sparse import SparseRows, vocabulary_indices
from botsift.models.classifier import Classifier, chosen_margin
from botsift.models.kernel import RadialKernel, scale_gamma
from botsift.models.matrix import TrainingData
from botsift.operators.calibration import CalibrationCurve, fit_curves
from botsift.operators.skew import top_rows
from botsift.operators.splits import assign_fold
from botsift.session import cache_capacity, cached, map_concurrently
from botsift.settings import Learner
from botsift.storage import materialize

# Every optimiser step runs a job over all partitions, so size them to amortise task overhead.
_NONZEROS_PER_PARTITION = 1_500_000

# Limit the batch size, as kernel features are dense until negligible values are dropped.
_ROWS_PER_STEP = 500

# Kernel features only approximate the objective, so they need not be fitted as precisely.
_SHARPNESS = {"linear": 300.0, "rbf": 30.0}
_TOLERANCES = {"logreg": 5e-8, "linear": 1e-5, "rbf": 1e-2}

_MAX_CONCURRENT_FITS = 8
_HEAP_BYTES_PER_FIT = 400 * 2**20
_CACHED_BYTES_PER_NONZERO = 12
_FIT_SLOTS_LOCK = threading.Lock()

_BALLAST_VALUE = 1e6
_BALLAST_VARIANCE_PER_PENALTY = 10


@dataclass(frozen=True)
class _Featurizer:
    """Converts batches of matrix entries to feature vectors for one fit. Runs on executors."""

    own_columns: np.ndarray
    idf: np.ndarray
    kernel: RadialKernel | None = None
    whitening: np.ndarray | None = None
    sharpness: float | None = None

    @property
    def num_features(self) -> int:
        return len(self.idf) + (self.kernel.num_extra_features if self.kernel else 0)

    @property
    def width(self) -> int:
        """The vector size: the number of features, plus one offset column for hinge loss."""
        return self.num_features + (1 if self.sharpness else 0)

    def tfidf(self, entry_lists: pa.Array) -> SparseRows:
        return (
            SparseRows.from_entries(entry_lists)
            .renumbered(self.own_columns)
            .tfidf(self.idf)
        )

    def vectors(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = self.tfidf(batch["entries"])
        size = batch.num_rows
        if self.kernel:
            rows = self.kernel.features(rows, len(self.idf), self.whitening)
        if self.sharpness:
            offsets = self.sharpness * (1 - 2 * batch["label"].to_numpy())
            last_column = np.full(size, self.num_features)
            rows = SparseRows.merge(
                [rows, SparseRows(size, np.arange(size), last_column, offsets)]
            )
        return batch.drop_columns("entries").append_column(
            "features", rows.as_vectors(self.width)
        )

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_STEP):
                yield self.vectors(batch.slice(start, _ROWS_PER_STEP))


def _fit_kernel(
    data: TrainingData, featurizer: _Featurizer, learner: Learner
) -> RadialKernel:
    """Compute gamma from all training rows and select the most frequent rows as landmarks.

    Ties are broken pseudo-randomly by fingerprint.
    """

    def compute_row_stats(entry_lists: pa.Array) -> pa.Array:
        rows = featurizer.tfidf(entry_lists)
        fields = [
            rows.fingerprints(),
            rows.row_sums(rows.values),
            rows.row_sums(rows.values**2),
        ]
        return pa.StructArray.from_arrays(fields, ["fingerprint", "cells", "squares"])

    stats_udf = arrow_udf(
        compute_row_stats, "fingerprint bigint, cells double, squares double"
    )
    train_df = data.matrix.filter(data.is_training)
    copies = col("copies")
    with cached(
        train_df.select(copies, "entries", stats_udf("entries").alias("row"))
    ) as rows:
        sums = rows.agg(
            F.sum(copies * col("row.cells")), F.sum(copies * col("row.squares"))
        )
        gamma = scale_gamma(data.sizes.rows, len(featurizer.idf), *sums.first())
        # Count and rank texts by fingerprint, so only the landmarks' entries are shuffled.
        frequency = F.sum(copies).alias("copies")
        text_counts = rows.groupBy("row.fingerprint").agg(frequency)
        top_texts = top_rows(
            text_counts, [copies.desc(), "fingerprint"], learner.landmarks
        )
        matched = rows.join(
            broadcast(top_texts),
            col("row.fingerprint") == top_texts.fingerprint,
            "semi",
        )
        landmarks = matched.groupBy("row.fingerprint").agg(
            frequency, first("entries").alias("entries")
        )
        landmarks = landmarks.toArrow().sort_by(
            [("copies", "descending"), ("fingerprint", "ascending")]
        )
    return RadialKernel(gamma, featurizer.tfidf(landmarks["entries"].combine_chunks()))


def _fit_featurizer(data: TrainingData, learner: Learner) -> _Featurizer:
    column_mapping = vocabulary_indices(data.terms, data.matrix_terms)
    tfidf_featurizer = _Featurizer(column_mapping, data.vocabulary["idf"].to_numpy())
    if learner.model_class == "logreg":
        return tfidf_featurizer
    svm_featurizer = replace(tfidf_featurizer, sharpness=_SHARPNESS[learner.kernel])
    if learner.kernel == "linear":
        return svm_featurizer
    kernel = _fit_kernel(data, tfidf_featurizer, learner)
    return replace(svm_featurizer, kernel=kernel, whitening=kernel.whitening())


class _FitSlots:
    """Limits concurrent fits, as each optimiser holds about a hundred dense vectors.

    Each fit also caches its own copy of the features. Copies that together exceed memory would be
    read from disk on every iteration, so such fits wait for a slot. One fit is always allowed.
    """

    def __init__(self, context: SparkContext):
        heap_slots = (
            context._jvm.java.lang.Runtime.getRuntime().maxMemory()
            // _HEAP_BYTES_PER_FIT
        )
        self._context = context
        self._most = min(heap_slots, _MAX_CONCURRENT_FITS)
        self._sizes: list[int] = []
        self._changed = threading.Condition()

    def _has_room(self, size: int) -> bool:
        # Running tasks may claim half of the cache capacity as execution memory.
        available_bytes = cache_capacity(self._context) / 2 - sum(self._sizes)
        return len(self._sizes) < self._most and size <= available_bytes

    @contextmanager
    def taken(self, size: int) -> Iterator[None]:
        """Wait to acquire a slot for a fit that caches ``size`` bytes, and release it on exit."""
        with self._changed:
            self._changed.wait_for(lambda: not self._sizes or self._has_room(size))
            self._sizes.append(size)
        try:
            yield
        finally:
            with self._changed:
                self._sizes.remove(size)
                self._changed.notify_all()


@cache
def _cached_fit_slots(context: SparkContext) -> _FitSlots:
    return _FitSlots(context)


def _get_fit_slots(context: SparkContext) -> _FitSlots:
    # Without the lock, concurrent fits could each create a separate _FitSlots instance.
    with _FIT_SLOTS_LOCK:
        return _cached_fit_slots(context)


def _calibration_fold(data: TrainingData, learner: Learner) -> Column:
    return assign_fold(data.keys, learner.calibration_folds)


@dataclass(frozen=True)
class _CachedTrainingSet:
    """The cached feature vectors of a training set, to which classifiers can be fitted."""

    data: TrainingData
    learner: Learner
    featurizer: _Featurizer
    vectors: DataFrame
    fold_weights: dict[int, float]
    cells: int

    def solve(self, held_out_fold: int | None = None) -> Classifier:
        """Fit a classifier, optionally holding out one calibration fold."""
        folds = [fold for fold in self.fold_weights if fold != held_out_fold]
        rows = (
            self.vectors.filter(col("fold").isin(folds))
            .drop("fold")
            .union(self._ballast())
        )
        estimator = self._estimator(
            sum(self.fold_weights[fold] for fold in folds) or 1.0
        )
        with _get_fit_slots(rows.sparkSession.sparkContext).taken(
            self.cells * _CACHED_BYTES_PER_NONZERO
        ):
            fitted = estimator.fit(
                rows.coalesce(math.ceil(self.cells / _NONZEROS_PER_PARTITION))
            )

        featurizer = self.featurizer
        scale = self.featurizer.sharpness or 1.0
        all_coef = fitted.coefficients.toArray()[: featurizer.num_features] / scale
        coef, kernel_coef = np.split(all_coef, [len(featurizer.idf)])
        if featurizer.kernel:
            kernel_coef[1:] = featurizer.whitening @ kernel_coef[1:]
        return Classifier(
            self.data.terms,
            featurizer.idf,
            coef,
            fitted.intercept / scale,
            self.data.features.ngram_range,
            featurizer.kernel,
            kernel_coef,
        )

    def _estimator(self, total_weight: float) -> LogisticRegression:
        learner = self.learner
        sharpness = self.featurizer.sharpness
        estimator = LogisticRegression(
            regParam=1 / (learner.c * total_weight * (sharpness or 1.0)),
            maxIter=learner.max_iter,
            tol=_TOLERANCES[learner.kernel if sharpness else "logreg"],
            standardization=False,
            weightCol="weight",
        )
        if sharpness:
            bounds = np.full(self.featurizer.num_features, np.inf)
            width = self.featurizer.width
            estimator.setLowerBoundsOnCoefficients(
                Matrices.dense(1, width, np.append(-bounds, 1))
            )
            estimator.setUpperBoundsOnCoefficients(
                Matrices.dense(1, width, np.append(bounds, 1))
            )
        return estimator

    def _ballast(self) -> DataFrame:
        """Return a synthetic row of near-zero weight that sets a variance floor for every feature.

        Spark ML scales features by their standard deviation, even with standardization off. Rare
        terms have very low variance, which inflates their penalty a millionfold and costs hundreds
        of extra passes. The row's effect on the solution is its weight times its value, about 1e-5.
        """
        weight = _BALLAST_VARIANCE_PER_PENALTY / self.learner.c / _BALLAST_VALUE**2
        values = array_repeat(lit(_BALLAST_VALUE), self.featurizer.width)
        return self.vectors.sparkSession.range(0, 1, 1, 1).select(
            lit(1.0).alias("label"),
            lit(weight).alias("weight"),
            array_to_vector(values).alias("features"),
        )


@contextmanager
def _cache_training_set(
    data: TrainingData, learner: Learner
) -> Iterator[_CachedTrainingSet]:
    featurizer = _fit_featurizer(data, learner)
    class_weight = (
        data.sizes.balanced_weight() if learner.class_weight == "balanced" else 1.0
    )
    rows = data.matrix.filter(data.is_training).select(
        col("is_bot").cast("double").alias("label"),
        (col("copies") * class_weight).alias("weight"),
        _calibration_fold(data, learner).alias("fold"),
        "entries",
    )
    schema = StructType(
        [*rows.drop("entries").schema, StructField("features", VectorUDT())]
    )
    with cached(rows.mapInArrow(featurizer, schema)) as vectors:
        nonzeros = F.sum(F.size(unwrap_udt("features")["values"]) + 1).alias("cells")
        fold_stats = (
            vectors.groupBy("fold")
            .agg(F.sum("weight").alias("weight"), nonzeros)
            .collect()
        )
        num_nonzeros = sum(row.cells for row in fold_stats)
        weights = {row.fold: row.weight for row in fold_stats}
        yield _CachedTrainingSet(
            data, learner, featurizer, vectors, weights, num_nonzeros
        )


def fit_classifier(data: TrainingData, learner: Learner = Learner()) -> Classifier:
    """Fit an uncalibrated classifier. SVM margins are not log-odds; see ``fit_calibrated``."""
    with _cache_training_set(data, learner) as train_set:
        return train_set.solve()


def fit_calibrated(
    data: TrainingData, learner: Learner
) -> tuple[Classifier, CalibrationCurve]:
    """Fit a classifier and a calibration curve that maps its margin to a probability.

    The curve is fitted on out-of-fold margins.
    """
    with _cache_training_set(data, learner) as train_set:
        folds = list(train_set.fold_weights)
        full_model, *fold_models = map_concurrently(
            data.matrix.sparkSession, train_set.solve, [None, *folds]
        )
    models_by_fold = dict(zip(folds, fold_models, strict=True))
    margin = chosen_margin(
        models_by_fold,
        _calibration_fold(data, learner),
        col("entries"),
        data.matrix_terms,
    )
    scores = data.matrix.filter(data.is_training).select(
        margin.alias("margin"), "bots", "humans"
    )
    scores = materialize(scores, "margins").withColumn("curve", lit(0))
    return full_model, fit_curves(scores, "curve")[0]


def fit_model(data: TrainingData, learner: Learner = Learner()) -> Classifier:
    """Fit a logistic regression or calibrated SVM whose margin is the log-odds of a bot."""
    if learner.model_class == "logreg":
        return fit_classifier(data, learner)
    classifier, curve = fit_calibrated(data, learner)
    return classifier.rescaled(curve.slope, curve.offset)
