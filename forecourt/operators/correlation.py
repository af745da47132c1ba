"""Pearson correlations. A constant column or too few rows yields null rather than an error."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    covar_pop,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from forecourt.functions.columns import column, quoted
from forecourt.functions.missing import is_finite
from forecourt.functions.statistics import is_non_constant
from forecourt.operators.frequencies import Frequencies
from forecourt.session import create_local_df


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``r`` for every ordered pair of ``columns``, using only rows where all of them are finite."""
    for name in columns:
        df = df.filter(is_finite(column(name)))
    stddevs = {
        name: when(is_non_constant(column(name)), stddev_pop(column(name)))
        for name in columns
    }
    pairs = []
    for a, b in product(columns, repeat=2):
        scale = stddevs[a] * stddevs[b]
        covariance = scale if a == b else covar_pop(*map(column, sorted([a, b])))
        pairs.append(struct(lit(a), lit(b), count("*"), try_divide(covariance, scale)))
    return df.select(inline(array(*pairs))).toDF("column_a", "column_b", "n_rows", "r")


def label_correlations(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Correlate the label with each column's frequency index and, for numeric columns, the raw value.

    The variables are named ``<column>_index`` and ``<column>``. Unlabelled rows affect only the
    indexes. A variable is constant within a level, so the label's per-level count, mean and variance
    are sufficient, which avoids joining the indexes back to the rows.
    """
    target = quoted(label)
    aggs = {
        "n": "count",
        "mean": "avg",
        "spread": "var_pop",
        "low": "min",
        "high": "max",
    }
    levels = Frequencies.count(
        df, columns, **{name: expr(f"{func}({target})") for name, func in aggs.items()}
    )
    # One row per column. Centring on these means avoids catastrophic cancellation in the sums of squares.
    means_df = levels.table.groupBy("column_name").agg(
        expr("try_divide(sum(n * value), sum(n)) AS x0"),
        expr("try_divide(sum(n * mean), sum(n)) AS y0"),
    )
    points_df = (
        levels.ranked()
        .join(broadcast(means_df), "column_name")
        .selectExpr(
            "stack(2, column_name || '_index', double(level_index), column_name, value - x0) AS (variable, x)",
            "mean - y0 AS y",
            *aggs,
        )
        .filter("x IS NOT NULL AND n > 0")
    )
    r = """CASE WHEN min(x) < max(x) AND min(low) < max(high) THEN
             sum(n * x * y) / sqrt((sum(n * x * x) - pow(sum(n * x), 2) / sum(n)) * sum(n * (spread + y * y)))
           END"""
    correlations_df = points_df.groupBy("variable").agg(F.sum("n"), expr(r))
    stats_by_variable = {
        variable: stats for variable, *stats in correlations_df.collect()
    }
    variables = [f"{name}_index" for name in columns]
    variables += [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    return create_local_df(
        df.sparkSession,
        [
            (variable, *stats_by_variable.get(variable, (0, None)))
            for variable in variables
        ],
        "variable string, n_rows bigint, r double",
    )
