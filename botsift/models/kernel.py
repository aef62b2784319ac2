"""An explicit feature map that approximates the radial basis function (RBF) kernel.

With ``g(x) = exp(-gamma |x|^2)`` and ``s = 2 gamma x.z``, the kernel is

    exp(-gamma |x - z|^2) = g(x) g(z) (1 + s) + g(x) g(z) (exp(s) - 1 - s).

The first part has exact features: a constant, and one per term. The second part, the *remainder*,
contains all higher-order term interactions. It is itself a kernel, and is projected onto a bounded
sample of landmark texts (the Nystroem method; Williams and Seeger, 2001). The remainder is near
zero for texts that share few terms, so these features are also sparse.

The same feature map is applied to every text, regardless of corpus size. A linear classifier on
these features trains in time linear in the number of documents, whereas the exact kernel compares
all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from botsift.functions.sparse import SparseRows

# Per-batch limits on the rows of remainders held in memory and the elementwise products computed.
_ROWS_PER_STEP = 256
_PRODUCTS_PER_STEP = 2_000_000

# A landmark feature below this threshold adds less than 0.0001 to nearly every inner product.
_NEGLIGIBLE = 0.004
_RIDGE = 1e-6


def scale_gamma(
    num_rows: int, num_terms: int, value_sum: float, sum_of_squares: float
) -> float:
    """Return ``1 / (num_terms * variance)``, taken over all matrix cells including zeros."""
    num_cells = num_rows * num_terms
    variance = sum_of_squares / num_cells - (value_sum / num_cells) ** 2
    return 1 / (num_terms * variance) if num_terms * variance > 1e-12 else 1.0


@dataclass(frozen=True)
class RadialKernel:
    """An RBF feature map defined by ``gamma`` and the TF-IDF vectors of the ``landmarks``."""

    gamma: float
    landmarks: SparseRows

    @property
    def num_extra_features(self) -> int:
        """The number of features after the term features: a constant, plus one per landmark."""
        return 1 + self.landmarks.num_rows

    def whitening(self) -> np.ndarray:
        """Compute the symmetric whitening matrix that maps landmark remainders to features."""
        eigvals, eigvecs = np.linalg.eigh(
            self._dense_remainders(self.landmarks, np.float64)
        )
        return (eigvecs / np.sqrt(eigvals.clip(0) + _RIDGE) @ eigvecs.T).astype(
            np.float32
        )

    def features(
        self, vectors: SparseRows, num_terms: int, whitening: np.ndarray
    ) -> SparseRows:
        """Map TF-IDF vectors to the features that a linear classifier is fitted on."""
        num_rows = vectors.num_rows
        damping = self._damping(vectors)
        projected = self._dense_remainders(vectors, np.float32) @ whitening
        rows, columns = np.divmod(
            np.flatnonzero(np.abs(projected) > _NEGLIGIBLE), len(whitening)
        )
        return SparseRows.merge(
            [
                self._first_order(vectors),
                SparseRows(
                    num_rows, np.arange(num_rows), np.full(num_rows, num_terms), damping
                ),
                SparseRows(
                    num_rows, rows, num_terms + 1 + columns, projected[rows, columns]
                ),
            ]
        )

    def dot(
        self, vectors: SparseRows, coef: np.ndarray, extra_coef: np.ndarray
    ) -> np.ndarray:
        """Compute the dot product of ``features`` with the coefficients.

        The landmark coefficients must already be whitened.
        """
        remainder_scores = [
            batch.dot(extra_coef[1:]) for _, batch in self._remainders(vectors)
        ]
        exact_scores = (
            self._first_order(vectors).dot(coef)
            + self._damping(vectors) * extra_coef[0]
        )
        return exact_scores + np.concatenate(remainder_scores)

    def _damping(self, vectors: SparseRows) -> np.ndarray:
        return np.exp(-self.gamma * vectors.row_sums(vectors.values**2))

    def _first_order(self, vectors: SparseRows) -> SparseRows:
        scale = np.sqrt(2 * self.gamma) * self._damping(vectors)
        return replace(vectors, values=scale[vectors.rows] * vectors.values)

    @cached_property
    def _landmark_index(self) -> tuple[SparseRows, np.ndarray]:
        """The landmarks indexed by term, and their damping factors. Computed once per task."""
        return self.landmarks.transposed(), self._damping(self.landmarks)

    def _dense_remainders(self, vectors: SparseRows, dtype: type) -> np.ndarray:
        dense = np.zeros((vectors.num_rows, self.landmarks.num_rows), dtype)
        for start, batch in self._remainders(vectors):
            dense[start:].ravel()[
                batch.rows * dense.shape[1] + batch.columns
            ] = batch.values
        return dense

    def _remainders(self, vectors: SparseRows) -> Iterator[tuple[int, SparseRows]]:
        """Yield the start offset and the landmark remainders for each batch of rows.

        A remainder is nonzero only if the row and the landmark share a term, and most pairs do not.
        """
        (landmarks_by_term, landmark_damping), row_damping = (
            self._landmark_index,
            self._damping(vectors),
        )
        batch_size = min(
            _ROWS_PER_STEP,
            1 + _PRODUCTS_PER_STEP // (1 + len(landmarks_by_term.values)),
        )
        for start in range(0, max(1, vectors.num_rows), batch_size):
            products = vectors.slice(start, batch_size).times(
                landmarks_by_term, len(landmark_damping)
            )
            nonzero_idx = np.flatnonzero(products != 0)
            rows = nonzero_idx // len(landmark_damping)
            columns = nonzero_idx - rows * len(landmark_damping)
            s = 2 * self.gamma * products.take(nonzero_idx)
            remainders = (np.expm1(s) - s) * (
                row_damping[start:][rows] * landmark_damping[columns]
            )
            yield start, SparseRows(len(products), rows, columns, remainders)
