"""Profiling, imputation and regression jobs grouped by vehicle model.

Models are grouped by exact string match, with null as its own group. The data can be heavily skewed, with one
very large model and many small ones, so no job here processes all of a model's listings in a single task.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.ml.grouped_linear import fit_per_group
from forecourt.operators.cleaning import drop_missing, fill_by_group
from forecourt.operators.ordering import top_k_per_group
from forecourt.operators.profiling import audit_constant_columns, profile_groups
from forecourt.plans.adverts import IMPUTED_COLUMNS, KEY, LABEL, SPLIT
from forecourt.sources.tables import LISTINGS

CANDIDATE_FEATURES = ("year", "transmission", "mileage", "fuel_type", "engine_size")


def per_model_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's row count, mean price, approximate price quartiles and approximate mileage cardinality."""
    return profile_groups(LISTINGS.read(spark, source), "model", LABEL, "mileage").toDF(
        "model",
        "n_listings",
        "n_priced",
        "mean_price",
        "price_p25",
        "price_p50",
        "price_p75",
        "approx_mileages",
    )


def per_model_top_priced(spark: SparkSession, source: str) -> DataFrame:
    """Return each model's ten most expensive listings, with null prices last and ties broken by ascending ID."""
    top_priced_df = top_k_per_group(
        LISTINGS.read(spark, source), "model", LABEL, KEY, 10
    )
    return top_priced_df.select(KEY, "model", "place", *IMPUTED_COLUMNS, LABEL)


def per_model_constant_columns(spark: SparkSession, source: str) -> DataFrame:
    """Identify the columns that are constant within each model and can be dropped before training."""
    return audit_constant_columns(
        LISTINGS.read(spark, source), "model", CANDIDATE_FEATURES
    )


def per_model_mean_fill(spark: SparkSession, source: str) -> DataFrame:
    """Impute year and mileage with per-model means, falling back to the global means."""
    return fill_by_group(
        LISTINGS.read(spark, source).select(KEY, "model", *IMPUTED_COLUMNS),
        "model",
        IMPUTED_COLUMNS,
    )


def per_model_regression(spark: SparkSession, source: str) -> DataFrame:
    """Regress price on year and mileage for each vehicle model, and evaluate on that model's test listings.

    The fit is null if there are fewer than ten training rows, or if year and mileage are constant or collinear in them.
    """
    complete_df = drop_missing(LISTINGS.read(spark, source), [*IMPUTED_COLUMNS, LABEL])
    return fit_per_group(
        complete_df,
        "model",
        IMPUTED_COLUMNS,
        LABEL,
        SPLIT.is_training(),
        min_rows=10,
        collinear=1e-4,
    )
