"""Small dense reference solvers used to validate the distributed models."""

from collections import Counter
from dataclasses import dataclass

import numpy as np

from tests.support import count_terms


@dataclass
class Vectorizer:
    terms: list[str]
    idf: np.ndarray

    @classmethod
    def fit(cls, texts) -> "Vectorizer":
        doc_freq = Counter(term for text in texts for term in count_terms(text))
        terms = sorted(term for term, count in doc_freq.items() if count >= 2)
        return cls(
            terms,
            np.log([(1 + len(texts)) / (1 + doc_freq[term]) for term in terms]) + 1,
        )

    def __call__(self, texts) -> np.ndarray:
        vocabulary = {term: column for column, term in enumerate(self.terms)}
        matrix = np.zeros((len(texts), len(vocabulary)))
        for row, text in enumerate(texts):
            for term, count in count_terms(text).items():
                if term in vocabulary:
                    matrix[row, vocabulary[term]] = count * self.idf[vocabulary[term]]
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
        )


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def compute_balanced_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels))[labels]


def fit_logistic_regression(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept, fitted by Newton's method on the dual coefficients."""
    gram, n_samples = x @ x.T, len(labels)
    params = np.zeros(n_samples + 1)
    design = np.column_stack([gram, np.ones(n_samples)])
    for _ in range(12):
        p = sigmoid(design @ params)
        residual = np.append(params[:-1] + weights * (p - labels), params[:-1].sum())
        jacobian = (
            np.eye(n_samples, n_samples + 1) + (weights * p * (1 - p))[:, None] * design
        )
        params -= np.linalg.solve(
            np.vstack([jacobian, np.append(np.ones(n_samples), 0)]), residual
        )
    return x.T @ params[:-1], params[-1]


def predict_logistic_probabilities(train_texts, labels, test_texts) -> np.ndarray:
    labels = np.asarray(labels)
    vectorizer = Vectorizer.fit(train_texts)
    coef, intercept = fit_logistic_regression(
        vectorizer(train_texts), labels, compute_balanced_weights(labels)
    )
    return sigmoid(vectorizer(test_texts) @ coef + intercept)


def solve_svm_dual(gram: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Run SMO and return the signed multipliers and dual objective (a primal lower bound)."""
    signs = 2.0 * labels - 1
    weights = compute_balanced_weights(labels)
    lower = np.minimum(0, signs * weights)
    upper = np.maximum(0, signs * weights)
    multipliers = np.zeros(len(labels))
    gradient = signs.copy()
    while True:
        i = np.where(multipliers < upper, gradient, -np.inf).argmax()
        j = np.where(multipliers > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return (
                multipliers,
                multipliers @ signs - multipliers @ gram @ multipliers / 2,
            )
        curvature = max(gram[i, i] + gram[j, j] - 2 * gram[i, j], 1e-12)
        max_step = min(upper[i] - multipliers[i], multipliers[j] - lower[j])
        step = min((gradient[i] - gradient[j]) / curvature, max_step)
        multipliers[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])


def rbf_kernel(x: np.ndarray, z: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(-gamma * ((x**2).sum(1)[:, None] + (z**2).sum(1) - 2 * x @ z.T))


def roc_auc(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1).mean() / 2
    )
