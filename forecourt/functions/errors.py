"""Prediction error metrics, as aggregate expressions that can be computed in a single pass."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from forecourt.functions.columns import quoted

ERROR = "(double({prediction}) - {label})"
PERCENT_ERROR = f"(100 * {ERROR} / nullif({{label}}, 0))"
SCORED_LABEL = "IF({prediction} IS NULL, NULL, {label})"

# Metrics use only rows with both a label and a prediction; percentage metrics also skip zero labels.
METRICS = {
    "n_rows": f"count({ERROR})",
    "bias": f"avg({ERROR})",
    "rmse": f"sqrt(avg({ERROR} * {ERROR}))",
    "mse": f"avg({ERROR} * {ERROR})",
    "mae": f"avg(abs({ERROR}))",
    "r2": f"IF(min({SCORED_LABEL}) < max({SCORED_LABEL}), 1 - try_divide(avg({ERROR} * {ERROR}), var_pop({SCORED_LABEL})), NULL)",
    "n_used": f"count({PERCENT_ERROR})",
    "n_skipped": f"count(*) - count({PERCENT_ERROR})",
    "mean_abs_pct": f"avg(abs({PERCENT_ERROR}))",
    "min_abs_pct": f"min(abs({PERCENT_ERROR}))",
    "max_abs_pct": f"max(abs({PERCENT_ERROR}))",
}
REGRESSION_METRICS = ("rmse", "mse", "mae", "r2")
PERCENT_METRICS = ("mean_abs_pct", "min_abs_pct", "max_abs_pct")


def percent_error(label_col: str, prediction_col: str) -> Column:
    """Return the signed error (prediction minus label) as a percentage of the label, or null if the label is 0."""
    return _format_metric_expr(PERCENT_ERROR, label_col, prediction_col)


def error_metrics(
    label_col: str, prediction_col: str, metric_names: Iterable[str]
) -> list[Column]:
    """Return the requested ``METRICS`` expressions, each aliased to its name."""
    return [
        _format_metric_expr(METRICS[name], label_col, prediction_col).alias(name)
        for name in metric_names
    ]


def _format_metric_expr(template: str, label_col: str, prediction_col: str) -> Column:
    return expr(
        template.format(label=quoted(label_col), prediction=quoted(prediction_col))
    )
