"""Streaming price prediction for incoming listings, using a pretrained linear model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt.functions.missing import has_levels
from forecourt.ml.features import Term, has_known_levels, weighted_sum
from forecourt.ml.linear import fit_linear
from forecourt.ml.moments import collect_moments
from forecourt.operators.cleaning import MeanFill
from forecourt.plans.adverts import (
    CATEGORICAL_COLUMNS,
    IMPUTED_COLUMNS,
    KEY,
    LABEL,
    NARROW_FEATURES,
    filter_modelling_listings,
)
from forecourt.sources.tables import LISTING_FEED, LISTINGS
from forecourt.storage import new_persistent_path, load_or_compute_json
from forecourt.streaming.runner import deduplicate_stream, route_to_sinks


def stream_score_listings(
    spark: SparkSession,
    source: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    table: str = "scored_messages",
) -> DataFrame:
    """Score each message once with a least-squares model trained on the listings table.

    The model is fitted before the first batch and saved in ``work_dir``, so predictions stay consistent after a
    restart even if the listings have changed. Scored messages are appended to ``work_dir/scored``, registered in
    the catalog as ``table``. Messages with a missing or unseen categorical level go to ``work_dir/set_aside``.
    """
    work_dir = work_dir or new_persistent_path(spark, "scoring")
    model = load_or_compute_json(
        spark,
        f"{work_dir}/model.json",
        lambda: _fit_scoring_model(LISTINGS.read(spark, source)),
    )
    feed = LISTING_FEED.stream(spark, source, files_per_batch).select(
        "message_id", KEY, *NARROW_FEATURES.columns
    )
    is_scored = col("status") == "scored"
    scored, unscored = route_to_sinks(
        _predict_prices(deduplicate_stream(feed), **model),
        work_dir,
        {
            "scored": lambda df: df.filter(is_scored),
            "set_aside": lambda df: df.filter(~is_scored),
        },
        {"scored": table},
    )
    return scored.union(unscored).select("message_id", KEY, "status", "prediction")


def _fit_scoring_model(listings: DataFrame) -> dict:
    imputer = MeanFill.fit(listings, IMPUTED_COLUMNS)
    moments = collect_moments(
        filter_modelling_listings(imputer.apply(listings)), NARROW_FEATURES.plus(LABEL)
    )
    pooled_moments = moments.pooled()
    model = fit_linear(pooled_moments, moments.predictors(NARROW_FEATURES), LABEL)
    return {
        "fill": imputer.values,
        "levels": {
            name: list(pooled_moments.level_counts(name))
            for name in CATEGORICAL_COLUMNS
        },
        "terms": model.terms,
        "coefficients": model.coefficients,
        "intercept": model.intercept,
    }


def _predict_prices(
    df: DataFrame,
    fill: dict,
    levels: dict,
    terms: list,
    coefficients: list,
    intercept: float,
) -> DataFrame:
    status = (
        when(~has_levels(*levels), "missing_level")
        .when(~has_known_levels(levels), "unseen_level")
        .otherwise("scored")
    )
    prediction = weighted_sum([Term(*term) for term in terms], coefficients) + intercept
    with_status = MeanFill(fill).apply(df).withColumn("status", status)
    return with_status.withColumn(
        "prediction", when(col("status") == "scored", prediction)
    )
