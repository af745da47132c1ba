"""Evaluation of predictions against their labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, var_pop

from forecourt.functions.columns import column
from forecourt.functions.errors import error_metrics, percent_error


def evaluate(
    df: DataFrame,
    label: str,
    prediction: str,
    metrics: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the requested ``error_metrics`` in one pass, overall or ``by`` group."""
    return df.groupBy(*map(column, by)).agg(*error_metrics(label, prediction, metrics))


def prediction_report(
    df: DataFrame, key: str, label: str, prediction: str = "prediction"
) -> DataFrame:
    """Return each row's key, label and prediction, with the signed percent error as ``per_error``."""
    return df.select(
        *map(column, [key, label, prediction]),
        percent_error(label, prediction).alias("per_error")
    )


def compare_with_estimates(
    predictions_df: DataFrame,
    estimates_df: DataFrame,
    key: str,
    label: str,
    estimate: str,
    by: str,
) -> DataFrame:
    """Compute the RMSE of external estimates and of the model's ``prediction`` for the same keys, ``by`` group.

    Both are measured against the label stored with each estimate. Estimates are pre-aggregated to
    a few moments before the join, so even a heavily skewed key joins as one row per group.
    """
    target = column(label)
    per_key_df = estimates_df.groupBy(column(key), column(by)).agg(
        count("*").alias("_n"),
        F.sum((column(estimate) - target) ** 2).alias("_squared_error"),
        avg(target).alias("_mean"),
        var_pop(target).alias("_variance"),
    )
    return (
        per_key_df.join(predictions_df.select(column(key), "prediction"), key)
        .groupBy(column(by))
        .agg(
            expr("sum(_n) AS n_rows"),
            expr("sqrt(sum(_squared_error) / sum(_n)) AS estimate_rmse"),
            expr(
                "sqrt(sum(_n * (_variance + pow(prediction - _mean, 2))) / sum(_n)) AS model_rmse"
            ),
        )
    )
