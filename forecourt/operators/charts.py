"""Aggregations for exploratory charts: group means, counts, histograms and scatter plots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    call_function,
    col,
    count,
    floor,
    lit,
    pmod,
    try_divide,
    when,
)

from forecourt.functions.columns import column, map_lookup, explode_metrics
from forecourt.functions.missing import finite_or_null


def value_counts(df: DataFrame, name: str) -> DataFrame:
    """Count the rows for each value of a column, including null."""
    return df.groupBy(column(name)).agg(count("*").alias("n_rows"))


def group_means(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Compute the row count and the mean of ``measure`` for each group."""
    return df.groupBy(*map(column, keys)).agg(
        count("*").alias("n_rows"), avg(column(measure)).alias("mean")
    )


def chart_means(
    df: DataFrame, charts: Mapping[str, Sequence[str]], measure: str
) -> DataFrame:
    """Compute ``group_means`` for several charts, each with its own grouping keys, in one pass.

    Rows are pre-aggregated at the finest grain, so only that small result is replicated for each
    chart. Keys that a chart does not use are null.
    """
    keys = list(dict.fromkeys(key for cols in charts.values() for key in cols))
    value = column(measure).cast("double")
    preaggregated_df = df.groupBy(*map(column, keys)).agg(
        count("*").alias("_rows"),
        count(value).alias("_values"),
        F.sum(value).alias("_total"),
    )
    groups = {
        chart: {key: when(lit(key in cols), column(key)) for key in keys}
        for chart, cols in charts.items()
    }
    return (
        preaggregated_df.select(
            explode_metrics(groups, "chart"), "_rows", "_values", "_total"
        )
        .groupBy("chart", *map(column, keys))
        .agg(
            F.sum("_rows").alias("n_rows"),
            try_divide(F.sum("_total"), F.sum("_values")).alias("mean"),
        )
    )


def histograms(df: DataFrame, bin_widths: Mapping[str, int]) -> DataFrame:
    """Bin each column by its integer bin width and return the count and share of each non-empty bin."""
    bin_starts = {}
    for name, width in bin_widths.items():
        floored = floor(finite_or_null(df.schema[name])).cast("bigint")
        bin_starts[name] = {"bin_start": floored - pmod(floored, lit(width))}
    bins_df = (
        df.select(explode_metrics(bin_starts))
        .filter(col("bin_start").isNotNull())
        .groupBy("column_name", "bin_start")
        .agg(count("*").alias("n_rows"))
    )
    # One row per column, so it is safe to broadcast.
    totals_df = bins_df.groupBy("column_name").agg(F.sum("n_rows").alias("total"))
    return bins_df.join(broadcast(totals_df), "column_name").select(
        "column_name",
        "bin_start",
        (col("bin_start") + map_lookup(col("column_name"), bin_widths, "bigint")).alias(
            "bin_end"
        ),
        "n_rows",
        (col("n_rows") / col("total")).alias("share"),
    )


def scatter_points(df: DataFrame, plots: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Count the rows at each distinct point of several plots, each defined by an (x, y) column pair."""
    points = {plot: {"x": column(x), "y": column(y)} for plot, (x, y) in plots.items()}
    return (
        df.select(explode_metrics(points, "plot"))
        .dropna()
        .groupBy("plot", "x", "y")
        .agg(count("*").alias("n_rows"))
    )


def scatter_density(df: DataFrame, x: str, y: str, resolution: int = 100) -> DataFrame:
    """Bin two integer columns on a square grid spanning their ranges and return each cell's count and means."""
    points_df = df.select(column(x), column(y)).filter(
        column(x).isNotNull() & column(y).isNotNull()
    )
    ranges = points_df.agg(
        *(array(F.min(column(axis)), F.max(column(axis))) for axis in (x, y))
    ).first()
    cells = []
    for axis, bounds in zip((x, y), ranges, strict=True):
        low, high = (bound or 0 for bound in bounds)
        scaled = (column(axis).cast("bigint") - low) * resolution
        cells.append(
            call_function("div", scaled, lit(high - low + 1))
            .cast("int")
            .alias(f"{axis}_cell")
        )
    return points_df.groupBy(*cells).agg(
        count("*").alias("n_rows"),
        *(avg(column(axis)).alias(f"mean_{axis}") for axis in (x, y)),
    )
