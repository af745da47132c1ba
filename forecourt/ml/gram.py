"""Quadratic solvers for models with any number of one-hot indicators from one categorical column.

Levels of a column are mutually exclusive, so their block of the Gram matrix is a diagonal matrix minus
a rank-one term. That block is eliminated in closed form, so the cost is linear in the number of levels.
"""

from dataclasses import dataclass

import numpy as np

# Standardised terms are treated as collinear if a linear combination of them has variance below this.
COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Gram:
    """A symmetric matrix stored as dense leading columns and a trailing block ``diag(diagonal) - outer(common)``."""

    border: np.ndarray
    diagonal: np.ndarray
    common: np.ndarray

    @property
    def width(self) -> int:
        """The number of dense columns."""
        return self.border.shape[1]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        head, tail = np.split(vector, [self.width])
        tail_product = (
            self.border[self.width :] @ head
            + self.diagonal * tail
            - self.common * (self.common @ tail)
        )
        return np.concatenate([vector @ self.border, tail_product])

    def plus_diagonal(self, values: np.ndarray) -> "Gram":
        """Return a new matrix with ``values`` added to the diagonal."""
        border = self.border + np.eye(*self.border.shape) * values[: self.width]
        return Gram(border, self.diagonal + values[self.width :], self.common)

    def least_norm_solution(self, rhs: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the minimum-norm solution of ``self @ x = rhs`` and the rank of the matrix."""
        eigvals, eigvecs, tail_solution = self._decomposed(rhs)
        nonzero = eigvals > COLLINEARITY_TOLERANCE * eigvals.max(initial=1)
        solution = tail_solution + eigvecs[:, nonzero] @ (
            rhs @ eigvecs[:, nonzero] / eigvals[nonzero]
        )
        null_basis = np.linalg.qr(eigvecs[:, ~nonzero])[0]
        return (
            solution - null_basis @ (solution @ null_basis),
            len(rhs) - null_basis.shape[1],
        )

    def minimise_with_l1(
        self, rhs: np.ndarray, penalty: np.ndarray, initial_coefs: np.ndarray
    ) -> np.ndarray:
        """Minimise ``b @ self @ b / 2 - rhs @ b + penalty @ |b|`` with an active-set method.

        With the signs of ``b`` fixed, the problem is a linear system. Coefficients that would change sign
        leave the active set, and zero coefficients whose gradient exceeds their penalty enter it. Unlike
        coordinate descent, this is exact and stays fast on nearly collinear terms, such as a year and a constant.
        """
        tolerance = 1e-12 * np.abs(rhs).max()
        coefs = initial_coefs
        signs = np.sign(initial_coefs)
        for _ in range(100 * len(rhs)):
            active = signs != 0
            neg_gradient = rhs - self.times(coefs) - penalty * signs
            step = np.zeros_like(coefs)
            eigvals, eigvecs, tail_solution = self._restricted(active)._decomposed(
                neg_gradient[active]
            )
            projection = neg_gradient[active] @ eigvecs
            projection[
                (eigvals < COLLINEARITY_TOLERANCE) & (np.abs(projection) < tolerance)
            ] = 0
            step[active] = tail_solution + eigvecs @ (
                projection / np.maximum(eigvals, COLLINEARITY_TOLERANCE / 100)
            )
            sign_changes = np.flatnonzero((coefs + step) * signs < 0)
            if sign_changes.size:
                coefs, leaving = self._advance(coefs, step, neg_gradient, sign_changes)
                signs[leaving] = 0
                continue
            coefs = coefs + step
            residual = rhs - self.times(coefs)
            entering = ~active & (np.abs(residual) - penalty > 10 * tolerance)
            if not entering.any():
                return coefs
            signs[entering] = np.sign(residual[entering])
        raise ArithmeticError("The elastic-net fit did not settle")

    def _advance(
        self,
        coefs: np.ndarray,
        step: np.ndarray,
        neg_gradient: np.ndarray,
        sign_changes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Line-search along ``step``, clamping 1, 2, 4, ... coefficients to zero while the objective improves."""
        breakpoints = -coefs[sign_changes] / step[sign_changes]
        step_sizes = np.unique(breakpoints)
        best = None
        best_delta = np.inf
        for power in range(len(step_sizes).bit_length()):
            step_size = step_sizes[2**power - 1]
            candidate = coefs + step_size * step
            leaving = sign_changes[breakpoints <= step_size]
            candidate[leaving] = 0
            delta = (candidate - coefs) @ (
                self.times(candidate - coefs) / 2 - neg_gradient
            )
            if delta >= best_delta:
                break
            best, best_delta = (candidate, leaving), delta
        return best

    def _restricted(self, mask: np.ndarray) -> "Gram":
        head, tail = np.split(mask, [self.width])
        return Gram(
            self.border[np.ix_(mask, head)], self.diagonal[tail], self.common[tail]
        )

    def _decomposed(self, rhs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Eliminate the trailing block and eigendecompose its Schur complement.

        Return the eigenvalues, the eigenvectors extended to all terms, and the trailing block's solution.
        """
        top_left, bottom_left = np.split(self.border, [self.width])
        solved = (
            np.column_stack([bottom_left, rhs[self.width :]]) / self.diagonal[:, None]
        )
        ratio = self.common / self.diagonal
        solved += np.outer(ratio, self.common @ solved) / (1 - self.common @ ratio)
        eigvals, eigvecs = np.linalg.eigh(top_left - bottom_left.T @ solved[:, :-1])
        return (
            eigvals,
            np.vstack([eigvecs, -solved[:, :-1] @ eigvecs]),
            np.pad(solved[:, -1], (self.width, 0)),
        )
