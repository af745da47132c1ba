"""Unpenalised logistic regression on numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    log,
    try_divide,
    when,
)

from forecourt.functions.columns import column
from forecourt.ml.features import Term, weighted_sum
from forecourt.operators.encoding import Scaler
from forecourt.reporting import publish_report
from forecourt.storage import checkpoint

MAX_ITERATIONS = 50


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression, with log-odds coefficients on the original feature scale."""

    intercept: float
    coefficients: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability of the outcome as a column expression."""
        log_odds = (
            weighted_sum(list(map(Term, self.coefficients)), self.coefficients.values())
            + self.intercept
        )
        return 1 / (1 + exp(-log_odds))


def fit_logistic(
    df: DataFrame, features: Sequence[str], outcome: Column
) -> LogisticModel:
    """Fit the boolean ``outcome`` by maximum likelihood. Constant features are dropped.

    Rows with identical features and outcome are aggregated into one weighted row, so Spark ML iterates
    over a much smaller table. Convergence status is reported; the fit cannot converge if the classes
    are linearly separable.
    """
    counts_df = checkpoint(
        df.groupBy(
            *map(column, features), outcome.cast("double").alias("_outcome")
        ).agg(count("*").alias("_n"))
    )
    scaler = Scaler.fit(counts_df, [*features, "_outcome"])
    non_constant = [name for name in features if scaler.moments[name][1]]
    if not non_constant or not scaler.moments["_outcome"][1]:
        odds = try_divide(
            F.sum(col("_n") * col("_outcome")), F.sum(col("_n") * (1 - col("_outcome")))
        )
        single_class_log_odds = when(F.max("_outcome") > 0, float("inf")).otherwise(
            float("-inf")
        )
        return LogisticModel(
            counts_df.agg(coalesce(log(odds), single_class_log_odds)).first()[0], {}
        )

    standardised = array_to_vector(
        array(*(scaler.scaled(name, centre=True) for name in non_constant))
    )
    glm = GeneralizedLinearRegression(
        family="binomial", labelCol="_outcome", weightCol="_n", tol=1e-7
    )
    model = glm.setMaxIter(MAX_ITERATIONS).fit(
        counts_df.select(standardised.alias("features"), "_outcome", "_n")
    )
    n_iterations = model.summary.numIterations
    publish_report(
        "logistic fit",
        {"iterations": n_iterations, "converged": n_iterations < MAX_ITERATIONS},
    )
    slopes = {
        name: float(slope) / scaler.moments[name][1]
        for name, slope in zip(non_constant, model.coefficients)
    }
    return LogisticModel(
        model.intercept
        - sum(slope * scaler.moments[name][0] for name, slope in slopes.items()),
        slopes,
    )
