"""PCA for feature sets whose covariance matrix is too large to fit in memory.

Each iteration solves the eigenproblem exactly on the head of a ``WideDesign`` plus a few directions
in its tail. Spark then multiplies the result by the covariance matrix, which gives updated tail
directions and a residual for the convergence check (the LOBPCG method; Knyazev, 2001). Tail levels
are rare and so have low variance: a large table normally converges in one iteration.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from forecourt.ml.features import Features
from forecourt.ml.moments import Moments
from forecourt.ml.pca import Components, leading_eigenpairs, principal_components
from forecourt.ml.wide_design import Projection, TailVectors, WideDesign
from forecourt.storage import OwnFolders

HEAD_LEVELS = 64
TOLERANCE = 2e-4
MAX_ITERATIONS = 200

# Floor on the relative eigengap: components with closer variances are not resolved any more precisely.
MIN_EIGENGAP = 0.01


@dataclass(frozen=True)
class WidePCA:
    """A fitted PCA model. ``components`` holds only the head loadings; ``projection`` holds all loadings."""

    components: Components
    projection: Projection
    n_features: int


def fit_wide_pca(
    df: DataFrame, features: Features, k: int, weight: str | None = None
) -> WidePCA:
    """Fit the top ``k`` principal components of the unscaled features, accurate to about 0.02%.

    Each component's sign is chosen so that its largest-magnitude loading is positive. ``df`` is scanned
    once. ``weight`` names an optional frequency weight column.
    """
    design = WideDesign(df, features, max(HEAD_LEVELS, k + 1), weight)
    if not design.tail_columns:
        components = principal_components(design.moments(), k)
        return WidePCA(
            components, design.projection(components.loadings, None), design.n_features
        )

    # The basis holds the updated tail loadings and the previous two iterates, k vectors each.
    basis = None
    gram = np.zeros((0, 0))
    folders = OwnFolders(df.sparkSession)
    for _ in range(MAX_ITERATIONS):
        moments = design.moments(basis)
        spectrum, loadings = _solve_in_subspace(moments, gram, k + 1)
        variances = spectrum[:k]
        loadings = loadings[:, :k]
        head, tail = np.split(loadings, [len(design.head)])

        scaled_projection = design.projection(
            head / variances, basis and basis.combined(tail / variances)
        )
        next_basis = design.tail_covariance(
            scaled_projection, moments.mean @ loadings / variances
        )
        if basis:
            next_basis = next_basis.followed_by(
                basis.combined(np.hstack([tail, np.eye(basis.width)[:, k : 2 * k]]))
            )
        basis = next_basis.stored(folders)
        gram = basis.gram()

        if _has_converged(gram, spectrum, design.tail_bound):
            head, tail_vectors = _orthonormalize_loadings(head, basis, gram)
            total_variance = (
                np.trace(moments.take(design.head).covariance(sample=True))
                + design.tail_variance
            )
            components = Components(
                design.head, head, variances, float(total_variance), moments.n
            )
            return WidePCA(
                components, design.projection(head, tail_vectors), design.n_features
            )
    raise ArithmeticError(
        f"The principal components did not converge in {MAX_ITERATIONS} iterations"
    )


def _solve_in_subspace(
    moments: Moments, gram: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading eigenpairs in the span of the head and the tail directions, in those coordinates."""
    norms = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    eigenvalues, directions = np.linalg.eigh(gram / np.outer(norms, norms))
    independent = eigenvalues > 1e-10
    n_head = len(moments.terms) - len(gram)
    orthonormal = np.eye(len(moments.terms), n_head + independent.sum())
    orthonormal[n_head:, n_head:] = (
        directions[:, independent] / np.sqrt(eigenvalues[independent]) / norms[:, None]
    )
    variances, vectors = leading_eigenpairs(
        orthonormal.T @ moments.covariance(sample=True) @ orthonormal, k
    )
    return variances, orthonormal @ vectors


def _has_converged(gram: np.ndarray, spectrum: np.ndarray, tail_bound: float) -> bool:
    """Check convergence using the norm of the last step, which is the eigenvector's relative residual.

    The eigenvalue error is at most the residual, and about its square if well separated from the tail.
    After the step, the eigenvector error is about the squared residual divided by the nearest eigengap.
    """
    variances, k = spectrum[:-1], len(spectrum) - 1
    step = np.eye(len(gram), k) - np.eye(len(gram), k, -k)
    squared_residuals = np.maximum(np.diag(step.T @ gram @ step), 0)
    tail_gap = np.maximum(1 - tail_bound / variances, np.sqrt(squared_residuals))
    adjacent_gaps = -np.diff(spectrum, prepend=np.inf)
    eigengap = np.maximum(
        np.minimum(adjacent_gaps[:-1], adjacent_gaps[1:]) / variances, MIN_EIGENGAP
    )
    return bool(np.all(squared_residuals <= TOLERANCE * np.minimum(tail_gap, eigengap)))


def _orthonormalize_loadings(
    head: np.ndarray, basis: TailVectors, gram: np.ndarray
) -> tuple[np.ndarray, TailVectors]:
    """Orthonormalise the combined head and updated tail loadings, and normalise their signs."""
    k = head.shape[1]
    transform = np.linalg.inv(np.linalg.cholesky(head.T @ head + gram[:k, :k])).T
    basis_weights = np.eye(basis.width, k) @ transform
    candidates = head @ transform
    if np.any(
        np.diag(basis_weights.T @ gram @ basis_weights) > np.max(candidates**2, axis=0)
    ):
        candidates = np.vstack([candidates, basis.combined(basis_weights).extremes()])
    signs = np.sign(candidates[np.abs(candidates).argmax(axis=0), range(k)])
    return head @ transform * signs, basis.combined(basis_weights * signs)
