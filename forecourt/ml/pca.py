"""Principal component analysis (PCA) computed from feature moments."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from forecourt.ml.features import Term
from forecourt.ml.moments import Moments

# Above this many terms, a matrix-free solver finds the same components without materialising the covariance matrix.
MAX_DENSE_TERMS = 1024
KRYLOV_DEPTH = 12
OVERSAMPLING_VECTORS = 4
MAX_RESTARTS = 2000
RESIDUAL_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Components:
    """The leading principal components, each with one column of ``loadings`` and one sample variance."""

    terms: tuple[Term, ...]
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float
    n_rows: int

    def explained(self) -> list[tuple[int, float | None, float | None]]:
        """Return each component's 1-based index, variance and explained variance ratio, with None where undefined."""
        return [
            (
                component,
                variance if self.n_rows > 1 else None,
                (
                    variance / self.total_variance
                    if self.n_rows > 1 and self.total_variance
                    else None
                ),
            )
            for component, variance in enumerate(self.variances.tolist(), start=1)
        ]


def principal_components(
    moments: Moments, k: int, standardise: bool = False
) -> Components:
    """Compute up to ``k`` components, each signed so its largest absolute loading (the first, on a tie) is positive.

    With ``standardise``, terms are scaled to unit variance and constant terms are dropped.
    """
    if standardise:
        moments = moments.take(
            [
                term
                for term, variance in zip(moments.terms, moments.variances)
                if variance
            ]
        )
        scale = moments.variances[:, None] ** -0.5
    else:
        scale = np.full(
            (len(moments.terms), 1), np.sqrt(moments.n / max(moments.n - 1, 1))
        )

    def matmul(vectors: np.ndarray) -> np.ndarray:
        return scale * moments.covariance_times(scale * vectors)

    if len(scale) <= MAX_DENSE_TERMS:
        variances, loadings = leading_eigenpairs(
            scale * moments.covariance() * scale.T, k
        )
    else:
        variances, loadings = _krylov_eigenpairs(matmul, len(scale), k)
    for loading in loadings.T:
        loading *= np.sign(loading[np.abs(loading) >= np.abs(loading).max() - 1e-12][0])
    return Components(
        moments.terms,
        loadings,
        variances,
        float(moments.variances @ scale[:, 0] ** 2),
        moments.n,
    )


def leading_eigenpairs(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues of a covariance matrix, and their eigenvectors as columns.

    The variances of an unscaled mileage and an indicator can differ by more than double precision resolves.
    The singular values of a matrix square root span half as many digits, which keeps the small ones accurate.
    """
    std = np.sqrt(np.maximum(np.diag(covariance), 0))
    divisor = np.where(std > 0, std, 1)
    eigvals, eigvecs = np.linalg.eigh(covariance / np.outer(divisor, divisor))
    matrix_sqrt = (
        std[:, None] * eigvecs * np.sqrt(np.where(eigvals > 1e-12, eigvals, 0))
    )
    vectors, singular_values, _ = np.linalg.svd(matrix_sqrt)
    singular_values[singular_values < 1e-15 * singular_values.max(initial=0)] = 0
    return singular_values[:k] ** 2, vectors[:, :k]


def _krylov_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray], size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading eigenpairs with a block Krylov method, restarting until convergence."""
    block = np.random.default_rng(0).standard_normal((size, k + OVERSAMPLING_VECTORS))
    for _ in range(MAX_RESTARTS):
        basis = block
        for _ in range(KRYLOV_DEPTH):
            basis = np.linalg.qr(
                np.hstack([basis, matmul(basis[:, -block.shape[1] :])])
            )[0]
        eigvals, eigvecs = np.linalg.eigh(basis.T @ matmul(basis))
        eigvals = eigvals[::-1][:k]
        block = basis @ eigvecs[:, ::-1][:, : k + OVERSAMPLING_VECTORS]
        if (
            np.abs(matmul(block[:, :k]) - block[:, :k] * eigvals).max()
            <= RESIDUAL_TOLERANCE * eigvals[0]
        ):
            return np.maximum(eigvals, 0), block[:, :k]
    raise ArithmeticError("The principal components did not converge")
