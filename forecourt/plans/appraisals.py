"""Accuracy metrics for price estimates from external valuation services."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt.functions.errors import PERCENT_METRICS, REGRESSION_METRICS
from forecourt.functions.missing import is_finite
from forecourt.operators.cleaning import deduplicate_by_key
from forecourt.operators.evaluation import (
    compare_with_estimates,
    evaluate,
    prediction_report,
)
from forecourt.plans.adverts import KEY, LABEL, SPLIT, load_modelling_listings
from forecourt.plans.validation import predict_test_adverts
from forecourt.sources.tables import APPRAISALS


def is_evaluable() -> Column:
    """Check whether an appraisal has a price and a finite estimate."""
    return col(LABEL).isNotNull() & is_finite(col("estimate"))


def percent_errors(spark: SparkSession, source: str) -> DataFrame:
    """Compute each estimate's signed percent error relative to the asking price."""
    return prediction_report(
        _deduplicate_appraisals(APPRAISALS.read(spark, source)),
        "appraisal_id",
        LABEL,
        "estimate",
    )


def regression_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute RMSE, MSE, MAE and R-squared for each appraiser."""
    appraisals_df = _deduplicate_appraisals(
        APPRAISALS.read(spark, source).filter(is_evaluable()), "appraiser"
    )
    return evaluate(
        appraisals_df,
        LABEL,
        "estimate",
        ["n_rows", *REGRESSION_METRICS],
        by=["appraiser"],
    )


def percent_error_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute each appraiser's mean, min and max absolute percent error, with counts of used and skipped estimates."""
    appraisals_df = _deduplicate_appraisals(APPRAISALS.read(spark, source), "appraiser")
    return evaluate(
        appraisals_df,
        LABEL,
        "estimate",
        ["n_used", "n_skipped", *PERCENT_METRICS],
        by=["appraiser"],
    )


def model_versus_appraisers(spark: SparkSession, source: str) -> DataFrame:
    """Compare the linear model's RMSE with each appraiser's on the test listings that appraiser valued."""
    _, test_df = predict_test_adverts(load_modelling_listings(spark, source))
    # The split depends only on the listing ID, so appraisals of training listings are filtered out before any shuffle.
    test_appraisals_df = APPRAISALS.read(spark, source).filter(
        is_evaluable() & ~SPLIT.is_training()
    )
    comparison_df = compare_with_estimates(
        test_df.filter(col("prediction").isNotNull()),
        _deduplicate_appraisals(test_appraisals_df, KEY, "appraiser"),
        KEY,
        LABEL,
        "estimate",
        by="appraiser",
    )
    return comparison_df.withColumnRenamed("estimate_rmse", "appraiser_rmse")


def _deduplicate_appraisals(appraisals_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by appraisal ID, keeping the price, the estimate (null unless finite) and ``columns``."""
    cleaned_df = appraisals_df.withColumn(
        "estimate", when(is_finite(col("estimate")), col("estimate"))
    )
    return deduplicate_by_key(cleaned_df, "appraisal_id", LABEL, "estimate", *columns)
