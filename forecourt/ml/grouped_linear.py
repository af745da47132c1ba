"""Per-group least-squares regression, computed entirely in Spark SQL.

Each group is reduced to its moments by a regular aggregation, so neither the largest group nor the
number of groups has to fit in one task. Moments are stored as a struct of ``n``, an array ``mean``
and a nested array ``covariance``, with the label after the features.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from forecourt.functions.columns import column, quoted
from forecourt.ml.gram import COLLINEARITY_TOLERANCE
from forecourt.ml.linear import CANCELLATION_TOLERANCE


def fit_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    label: str,
    is_training: Column,
    min_rows: int = 10,
    collinear: float = 1e-4,
) -> DataFrame:
    """Fit each group and return its ``n_train``, ``n_test``, ``intercept``, ``coef_<feature>`` and ``test_rmse``.

    The fit is null with fewer than ``min_rows`` training rows, or in the cases described in ``solve_least_squares``.
    """
    variables = [f"x{i}" for i in range(len(features) + 1)]
    numeric_cols = [
        column(name).cast("double").alias(alias)
        for name, alias in zip([*features, label], variables)
    ]
    moments_df = (
        df.select(column(group_col), is_training.alias("_training"), *numeric_cols)
        .groupBy(column(group_col))
        .agg(
            _moments(variables, "_training").alias("_train"),
            _moments(variables, "NOT _training").alias("_test"),
        )
    )
    fit_input_df = moments_df.withColumn(
        "_enough", when(col("_train.n") >= min_rows, col("_train"))
    )
    return solve_least_squares(fit_input_df, "_enough", features, collinear).select(
        column(group_col),
        col("_train.n").alias("n_train"),
        col("_test.n").alias("n_test"),
        "intercept",
        *(column(f"coef_{name}") for name in features),
        rmse_from_moments("_test", features).alias("test_rmse"),
    )


def solve_least_squares(
    df: DataFrame,
    moments_col: str,
    features: Sequence[str],
    collinear: float = COLLINEARITY_TOLERANCE,
) -> DataFrame:
    """Add ``intercept`` and ``coef_<feature>`` columns fitted from each row's ``moments_col``.

    They are null if a feature is constant, or if the fraction of its variance unexplained by the preceding
    features is below ``collinear``. Uses Gauss-Jordan elimination with one step per feature.
    """
    n_features = len(features)
    df = df.withColumn("_system", col(f"{moments_col}.covariance"))
    for pivot in range(n_features):
        normalised_row = (
            f"transform(_system[{pivot}], entry -> entry / _system[{pivot}][{pivot}])"
        )
        elimination_sql = f"""
            CASE WHEN _system[{pivot}][{pivot}] > 0
                  AND _system[{pivot}][{pivot}] >= {collinear!r}D * {moments_col}.covariance[{pivot}][{pivot}]
            THEN transform(_system, (equation, at) -> IF(
                at = {pivot},
                {normalised_row},
                zip_with(equation, {normalised_row}, (entry, unit) -> entry - equation[{pivot}] * unit)))
            END"""
        df = df.withColumn("_system", expr(elimination_sql))
    slopes = {
        f"coef_{name}": col("_system")[i][n_features] for i, name in enumerate(features)
    }
    mean = col(f"{moments_col}.mean")
    intercept = mean[n_features] - sum(
        slope * mean[i] for i, slope in enumerate(slopes.values())
    )
    return df.withColumns({"intercept": intercept, **slopes}).drop("_system")


def rmse_from_moments(moments_col: str, features: Sequence[str]) -> Column:
    """Return the RMSE of the ``solve_least_squares`` fit on the rows summarised by ``moments_col``."""
    weights = list(enumerate([*(quoted(f"coef_{name}") for name in features), "-1"]))
    bias = " + ".join(
        ["intercept", *(f"{weight} * {moments_col}.mean[{i}]" for i, weight in weights)]
    )
    summands = [
        f"{a} * {b} * {moments_col}.covariance[{i}][{j}]"
        for i, a in weights
        for j, b in weights
    ]
    variance = " + ".join(summands)
    magnitude = " + ".join(f"abs({summand})" for summand in summands)
    return expr(
        f"sqrt(IF({variance} > {CANCELLATION_TOLERANCE!r}D * ({magnitude}), {variance}, 0) + pow({bias}, 2))"
    )


def moments_struct(
    n: str, means: Sequence[str], covariance: Sequence[Sequence[str]]
) -> Column:
    """Build the moments struct expected by ``solve_least_squares`` from SQL expressions for its fields."""
    rows_sql = ", ".join(f"array({', '.join(row)})" for row in covariance)
    return expr(
        f"named_struct('n', {n}, 'mean', array({', '.join(means)}), 'covariance', array({rows_sql}))"
    )


def _moments(variables: Sequence[str], condition: str) -> Column:
    filter_sql = f"FILTER (WHERE {condition})"

    def covariance_sql(a: str, b: str) -> str:
        if a == b:
            return f"IF(min({a}) {filter_sql} < max({a}) {filter_sql}, var_pop({a}) {filter_sql}, 0)"
        return f"covar_pop({min(a, b)}, {max(a, b)}) {filter_sql}"

    return moments_struct(
        f"count(*) {filter_sql}",
        [f"avg({name}) {filter_sql}" for name in variables],
        [[covariance_sql(a, b) for b in variables] for a in variables],
    )
