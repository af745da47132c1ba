"""Incremental refitting of a linear price model, with one version per day."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, to_date

from forecourt.ml.grouped_linear import (
    moments_struct,
    rmse_from_moments,
    solve_least_squares,
)
from forecourt.operators.cleaning import drop_missing
from forecourt.plans.adverts import IMPUTED_COLUMNS, LABEL
from forecourt.sources.tables import LISTING_FEED, LISTINGS
from forecourt.storage import new_persistent_path, load_or_compute_json
from forecourt.streaming.runner import deduplicate_stream, maintain_running_totals

MOMENT_COLUMNS = (*IMPUTED_COLUMNS, LABEL)


def stream_linear_refit(
    spark: SparkSession,
    source: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    table: str = "daily_price_models",
) -> DataFrame:
    """Regress price on year and mileage for each day, using the listings table and all messages received by then.

    The catalog ``table`` stores each day's sufficient statistics with its model, so a late message
    updates the models for its day and all later days without rescanning any listings.
    """
    work_dir = work_dir or new_persistent_path(spark, "refit")
    initial_stats = load_or_compute_json(
        spark,
        f"{work_dir}/catalog.json",
        lambda: _compute_sufficient_stats(LISTINGS.read(spark, source)),
    )
    feed = drop_missing(
        LISTING_FEED.stream(spark, source, files_per_batch), MOMENT_COLUMNS
    )
    messages = feed.select(
        "message_id", to_date("received_at").alias("received_day"), *MOMENT_COLUMNS
    )

    def fit_daily_models(daily_stats: DataFrame) -> DataFrame:
        fits = solve_least_squares(
            daily_stats.withColumn("_moments", _cumulative_moments(initial_stats)),
            "_moments",
            IMPUTED_COLUMNS,
        )
        return fits.withColumns(
            {
                "n_rows": col("_moments.n"),
                "rmse": rmse_from_moments("_moments", IMPUTED_COLUMNS),
            }
        ).drop("_moments")

    daily_models = maintain_running_totals(
        deduplicate_stream(messages),
        work_dir,
        table,
        ["received_day"],
        _build_sum_aggregates(),
        fit_daily_models,
    )
    return daily_models.select(
        "received_day",
        "n_rows",
        "intercept",
        *(f"coef_{name}" for name in IMPUTED_COLUMNS),
        "rmse",
    )


def _sum_column_name(*factors: str) -> str:
    return "_".join(["sum", *sorted(factors)])


def _build_sum_aggregates() -> dict[str, Column]:
    """Build count, sum and sum-of-products aggregates as exact integers, so summation order does not matter."""
    products = [
        factors
        for degree in (1, 2)
        for factors in combinations_with_replacement(MOMENT_COLUMNS, degree)
    ]
    return {"n": count("*")} | {
        _sum_column_name(*factors): expr(
            f"sum(CAST(1L * {' * '.join(factors)} AS DECIMAL(28)))"
        )
        for factors in products
    }


def _compute_sufficient_stats(listings: DataFrame) -> dict[str, int]:
    aggregates = _build_sum_aggregates()
    totals = drop_missing(listings, MOMENT_COLUMNS).agg(*aggregates.values()).first()
    return {
        name: int(total or 0) for name, total in zip(aggregates, totals, strict=True)
    }


def _cumulative_moments(initial_stats: dict[str, int]) -> Column:
    """Compute moments over ``initial_stats`` and all days to date. The window has only one row per calendar day."""
    totals = {
        name: f"({initial}BD + sum({name}) OVER (ORDER BY received_day))"
        for name, initial in initial_stats.items()
    }
    n = totals["n"]

    def covariance(a: str, b: str) -> str:
        return f"({n} * {totals[_sum_column_name(a, b)]} - {totals[_sum_column_name(a)]} * {totals[_sum_column_name(b)]}) / pow({n}, 2)"

    means = [
        f"{totals[_sum_column_name(name)]} / double({n})" for name in MOMENT_COLUMNS
    ]
    return moments_struct(
        f"bigint({n})",
        means,
        [[covariance(a, b) for b in MOMENT_COLUMNS] for a in MOMENT_COLUMNS],
    )
