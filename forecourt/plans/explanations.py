"""Model interpretability reports: coefficients, tree structure, feature importance and partial dependence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions.missing import is_finite
from forecourt.ml.linear import LinearSetting, fit_linear
from forecourt.ml.moments import collect_moments
from forecourt.ml.trees.learner import TreeLearner
from forecourt.ml.tuning import parameter_grid
from forecourt.plans.adverts import (
    IMPUTED_COLUMNS,
    FOREST,
    LABEL,
    NARROW_FEATURES,
    NUMERIC_FEATURES,
    TREE,
    load_modelling_listings,
)
from forecourt.session import create_local_df
from forecourt.sources.tables import LISTINGS

REGULARISATION_PATH_GRID = parameter_grid(
    LinearSetting,
    penalty=[0.01, 0.1, 0.5, 100.0, 1000.0, 5000.0],
    l1_share=[0.5, 0.7, 1.0],
)


def least_squares_coefficients(spark: SparkSession, source: str) -> DataFrame:
    """Return OLS price coefficients for year, mileage, fuel type and transmission; rarest levels are the baseline."""
    moments = collect_moments(
        load_modelling_listings(spark, source), NARROW_FEATURES.plus(LABEL)
    )
    pooled_moments = moments.pooled()
    model = fit_linear(pooled_moments, moments.predictors(NARROW_FEATURES), LABEL)
    slopes = zip((term.name for term in model.terms), model.coefficients, strict=True)
    return create_local_df(
        spark,
        [
            (term, coefficient, pooled_moments.n)
            for term, coefficient in [("intercept", model.intercept), *slopes]
        ],
        "term string, coefficient double, n_rows bigint",
    )


def elastic_net_path(spark: SparkSession, source: str) -> DataFrame:
    """Compute the elastic net regularisation path for year, mileage and engine size.

    Uses complete cases only, with no imputation.
    """
    features = NUMERIC_FEATURES.plus("engine_size")
    complete_df = (
        LISTINGS.read(spark, source)
        .dropna(subset=[*IMPUTED_COLUMNS, LABEL])
        .filter(is_finite(col("engine_size")))
    )
    moments = collect_moments(complete_df, features.plus(LABEL))
    pooled_moments = moments.pooled()
    records = []
    for params in REGULARISATION_PATH_GRID:
        model = fit_linear(pooled_moments, moments.predictors(features), LABEL, params)
        records.append(
            (
                params.penalty,
                params.l1_share,
                model.intercept,
                *model.coefficients,
                model.rmse(pooled_moments),
            )
        )
    return create_local_df(
        spark,
        records,
        "penalty double, l1_share double, intercept double, coef_year double, coef_mileage double,"
        " coef_engine_size double, rmse double",
    )


def tree_nodes(spark: SparkSession, source: str) -> DataFrame:
    """Return the nodes of a price regression tree. Node k routes values <= its threshold to 2k, others to 2k + 1."""
    tree = TreeLearner(
        load_modelling_listings(spark, source), NARROW_FEATURES, LABEL, [TREE]
    ).fit(TREE)
    return tree.readable_nodes().drop("tree").withColumnRenamed("value", "mean_price")


def forest_feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank the four features by their share of the random forest's total impurity reduction.

    A categorical feature's importance includes the splits on all its levels. Importances sum to 1.
    """
    forest = TreeLearner(
        load_modelling_listings(spark, source), NARROW_FEATURES, LABEL, [FOREST]
    ).fit(FOREST)
    ranked_features = sorted(forest.importances().items(), key=lambda item: -item[1])
    return create_local_df(
        spark,
        [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked_features, start=1)
        ],
        "feature string, importance double, place int",
    )


def depreciation_curves(spark: SparkSession, source: str) -> DataFrame:
    """Compute the partial dependence of the random forest's predicted price on year and on mileage.

    Older vehicles also have higher mileage, so a raw plot of price by year confounds the two effects.
    """
    learner = TreeLearner(
        load_modelling_listings(spark, source), NARROW_FEATURES, LABEL, [FOREST]
    )
    return learner.fit(FOREST).partial_dependence(learner.cells, count="n")
