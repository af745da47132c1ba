"""Least-squares and elastic-net regression, fitted and cross-validated from moments."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from forecourt.functions.splitting import Split
from forecourt.ml.features import Features, Term, weighted_sum
from forecourt.ml.gram import Gram
from forecourt.ml.moments import GroupedMoments, Moments, collect_moments
from forecourt.ml.tuning import FoldScore, Search, TuningResult

# Floating-point cancellation leaves a perfect fit with a residual variance of about this fraction
# of its summands. Anything up to that is treated as 0.
CANCELLATION_TOLERANCE = 1e-15


class LinearSetting(NamedTuple):
    """Elastic-net hyperparameters, as in Spark ML. The default is ordinary least squares.

    With ``b`` a coefficient times its term's standard deviation and ``s`` the label's standard deviation,
    the objective is ``mse / 2 + penalty * (l1_share * sum(|b|) + (1 - l1_share) * sum(b^2) / (2 * s))``.
    """

    penalty: float = 0.0
    l1_share: float = 0.0
    fit_intercept: bool = True

    def parameters(self) -> dict[str, float]:
        """Return the hyperparameters as a dict."""
        return self._asdict()


LEAST_SQUARES = LinearSetting()


@dataclass(frozen=True)
class LinearModel:
    """A fitted model on the original feature scale. ``unique`` is false if terms were constant or collinear."""

    terms: tuple[Term, ...]
    label: str
    intercept: float
    coefficients: tuple[float, ...]
    unique: bool

    def prediction(self) -> Column:
        """Return the prediction as a column expression."""
        return weighted_sum(self.terms, self.coefficients) + self.intercept

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the prediction as a column."""
        return df.withColumn(output_col, self.prediction())

    def rmse(self, moments: Moments) -> float | None:
        """Return the RMSE on the rows summarised by ``moments``, or None if there are none."""
        if not moments.n:
            return None
        selected = moments.take([*self.terms, Term(self.label)])
        weights = np.array([*self.coefficients, -1.0])
        variance = weights @ selected.covariance_times(weights[:, None])[:, 0]
        if (
            variance
            <= CANCELLATION_TOLERANCE
            * (np.abs(weights) @ np.sqrt(selected.variances)) ** 2
        ):
            variance = 0.0
        return float(
            np.sqrt(variance + (self.intercept + weights @ selected.mean) ** 2)
        )


def fit_linear(
    moments: Moments,
    terms: Sequence[Term],
    label: str,
    params: LinearSetting = LEAST_SQUARES,
) -> LinearModel:
    """Fit a linear regression of ``label`` on ``terms``. Uninformative terms get a coefficient of exactly 0."""
    selected = moments.take([*terms, Term(label)])
    # Without an intercept, use raw second moments instead of central ones.
    offset = np.zeros_like(selected.mean) if params.fit_intercept else selected.mean
    scale = np.sqrt(selected.variances + offset**2)
    dense_idx, level_idx = _partition_terms(selected, np.flatnonzero(scale[:-1] > 0))
    fit_idx = np.concatenate([dense_idx, level_idx])
    columns = np.append(dense_idx, len(terms))
    products = (
        selected.covariance(columns=columns) + np.outer(offset, offset[columns])
    )[fit_idx] / scale[fit_idx, None]
    scaled_means = selected.mean[level_idx] / scale[level_idx]
    gram = Gram(
        products[:, :-1] / scale[dense_idx],
        scaled_means / scale[level_idx],
        scaled_means * params.fit_intercept,
    )

    solution, rank = gram.least_norm_solution(products[:, -1])
    if params.penalty and solution.any():
        scaled_std = np.sqrt(selected.variances[fit_idx]) / scale[fit_idx]
        label_std = np.sqrt(selected.variances[-1]) or abs(selected.mean[-1])
        l2_penalty = params.penalty * (1 - params.l1_share) * scaled_std**2 / label_std
        l1_penalty = params.penalty * params.l1_share * scaled_std
        solution = gram.plus_diagonal(l2_penalty).minimise_with_l1(
            products[:, -1], l1_penalty, solution
        )

    coefficients = np.zeros(len(terms))
    coefficients[fit_idx] = solution / scale[fit_idx]
    intercept = (
        selected.mean[-1] - coefficients @ selected.mean[:-1]
        if params.fit_intercept
        else 0.0
    )
    return LinearModel(
        tuple(terms),
        label,
        float(intercept),
        tuple(coefficients.tolist()),
        rank == len(terms),
    )


def cross_validate_linear(
    spark: SparkSession,
    fold_moments: GroupedMoments,
    features: Features,
    label: str,
    param_grid: Sequence[LinearSetting],
    folds: range,
) -> TuningResult:
    """Cross-validate ``param_grid`` over ``folds``, then refit with the best parameters on all folds.

    The (fold, parameters) trials are distributed across Spark tasks.
    """
    terms = fold_moments.predictors(features)
    trials = list(product(folds, param_grid))

    def score_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rmses = []
            for fold, params in (
                trials[trial_id] for trial_id in batch["id"].to_pylist()
            ):
                train = fold_moments.pooled(other for other in folds if other != fold)
                rmses.append(
                    fit_linear(train, terms, label, params).rmse(fold_moments[fold])
                    if train.n
                    else None
                )
            yield batch.append_column("rmse", pa.array(rmses, pa.float64()))

    trials_df = spark.range(
        len(trials),
        numPartitions=min(len(trials), spark.sparkContext.defaultParallelism),
    )
    rmse = dict(trials_df.mapInArrow(score_trials, "id bigint, rmse double").collect())
    pooled = fold_moments.pooled(folds)
    scores = (
        FoldScore(
            params,
            fold,
            pooled.n - fold_moments[fold].n,
            fold_moments[fold].n,
            rmse[trial_id],
        )
        for trial_id, (fold, params) in enumerate(trials)
    )
    search = Search.from_folds(param_grid, scores)
    return TuningResult(search, fit_linear(pooled, terms, label, search.best))


def tune_linear(
    df: DataFrame,
    features: Features,
    label: str,
    param_grid: Sequence[LinearSetting],
    split: Split,
) -> TuningResult:
    """Cross-validate ``param_grid`` on the training rows and refit the best model, in one pass over ``df``."""
    fold_moments = collect_moments(df, features.plus(label), by=split.training_fold())
    return cross_validate_linear(
        df.sparkSession, fold_moments, features, label, param_grid, split.folds
    )


def _partition_terms(
    moments: Moments, term_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split term indices into dense terms and the levels of the highest-cardinality column.

    That column's most frequent level stays with the dense terms, so the remaining levels are not collinear.
    """
    indicator_idx = term_idx[~moments.is_numeric[term_idx]]
    top_cardinality = [
        name
        for name, _ in Counter(
            moments.terms[i].column for i in indicator_idx
        ).most_common(1)
    ]
    level_idx = np.array(
        [i for i in indicator_idx if moments.terms[i].column in top_cardinality],
        np.int64,
    )
    level_idx = level_idx[np.argsort(moments.mean[level_idx])[:-1]]
    return np.setdiff1d(term_idx, level_idx), level_idx
