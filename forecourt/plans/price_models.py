"""Train price models from the raw table, score held-out listings and rank the model families."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, floor, greatest, lit, var_pop
from pyspark.sql.types import StructType

from forecourt.functions.errors import PERCENT_METRICS, REGRESSION_METRICS
from forecourt.ml.features import Features
from forecourt.ml.linear import cross_validate_linear, tune_linear
from forecourt.ml.logistic import fit_logistic
from forecourt.ml.moments import GroupedMoments, collect_moments
from forecourt.ml.stored_split import split_once
from forecourt.ml.study import CandidateModel, compare_families, search_families
from forecourt.ml.trees.learner import TreeLearner
from forecourt.ml.trees.setting import TreeSetting
from forecourt.ml.tuning import Regressor, TuningResult, nulls_last_key
from forecourt.ml.wide_design import Projection
from forecourt.ml.wide_pca import fit_wide_pca
from forecourt.operators.cleaning import MeanFill, require_complete
from forecourt.operators.evaluation import evaluate, prediction_report
from forecourt.operators.frequencies import Frequencies
from forecourt.plans.adverts import (
    BOOSTED,
    IMPUTED_COLUMNS,
    FOREST,
    FOREST_GRID,
    KEY,
    LABEL,
    LINEAR_GRID,
    NARROW_FEATURES,
    PCA_FEATURES,
    SPLIT,
    TREE_GRID,
    WIDE_FEATURES,
    filled_listings,
    load_modelling_listings,
    filter_modelling_listings,
)
from forecourt.reporting import publish_report
from forecourt.session import create_local_df
from forecourt.sources.tables import LISTINGS
from forecourt.storage import checkpoint

FAMILIES = {"linear": LINEAR_GRID, "forest": FOREST_GRID, "tree": TREE_GRID}
HYPERPARAMETER_SCHEMA = "penalty double, l1_share double, fit_intercept boolean, num_trees int, max_depth int, max_bins int"
PERCENT_ERROR_SCHEMA = ", ".join(f"{metric} double" for metric in PERCENT_METRICS)
MIN_PROBABILITY = 1e-6
PRICE_BAND_WIDTH = 2500


def linear_price_model(spark: SparkSession, source: str) -> DataFrame:
    """Return test set predictions and percentage errors from a cross-validated elastic net."""
    listings = load_modelling_listings(spark, source)
    return _evaluate_best_model(
        listings, tune_linear(listings, NARROW_FEATURES, LABEL, LINEAR_GRID, SPLIT)
    )


def pca_price_model(spark: SparkSession, source: str) -> DataFrame:
    """Return test set predictions and percentage errors from an elastic net on two principal components."""
    listings = load_modelling_listings(spark, source)
    projection, tuning_result = tune_on_components(listings)
    return _evaluate_best_model(
        projection.apply(listings, PCA_FEATURES.numeric), tuning_result
    )


def tune_on_components(listings: DataFrame) -> tuple[Projection, TuningResult]:
    """Fit the first two principal components and cross-validate an elastic net on them in a single pass."""
    projection, fold_moments = _moments_with_scores(listings, PCA_FEATURES)
    return projection, cross_validate_linear(
        listings.sparkSession,
        fold_moments,
        PCA_FEATURES,
        LABEL,
        LINEAR_GRID,
        SPLIT.folds,
    )


def forest_price_model(spark: SparkSession, source: str) -> DataFrame:
    """Return test set predictions and percentage errors from a cross-validated random forest."""
    return _tune_and_evaluate_trees(load_modelling_listings(spark, source), FOREST_GRID)


def tree_price_model(spark: SparkSession, source: str) -> DataFrame:
    """Return test set predictions and percentage errors from a cross-validated regression tree."""
    return _tune_and_evaluate_trees(load_modelling_listings(spark, source), TREE_GRID)


def boosted_price_model(spark: SparkSession, source: str) -> DataFrame:
    """Return test set predictions and percentage errors from gradient-boosted trees."""
    listings = load_modelling_listings(spark, source)
    return _test(
        listings,
        TreeLearner(listings, NARROW_FEATURES, LABEL, [BOOSTED], SPLIT).fit(BOOSTED),
    )


def pca_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare the tuned linear model's test RMSE with and without PCA.

    Moments for both variants are computed in a single pass, so they share the same split and folds.
    """
    _, fold_moments = _moments_with_scores(
        load_modelling_listings(spark, source),
        NARROW_FEATURES.plus(*PCA_FEATURES.numeric),
    )
    train_moments = fold_moments.pooled(SPLIT.folds)
    test_moments = fold_moments[None]
    rmse_by_variant = {
        variant: cross_validate_linear(
            spark, fold_moments, features, LABEL, LINEAR_GRID, SPLIT.folds
        ).model.rmse(test_moments)
        for variant, features in {"plain": NARROW_FEATURES, "pca": PCA_FEATURES}.items()
    }
    best_variant = min(
        rmse_by_variant, key=lambda variant: nulls_last_key(rmse_by_variant[variant])
    )
    return create_local_df(
        spark,
        [
            (variant, train_moments.n, test_moments.n, rmse, variant == best_variant)
            for variant, rmse in rmse_by_variant.items()
        ],
        "variant string, n_train bigint, n_test bigint, test_rmse double, better boolean",
    )


def model_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Tune linear, random forest and decision tree models end to end, and rank them by test RMSE.

    ``cv_rmse`` is the mean RMSE across folds for the best hyperparameters, and ``train_rmse`` is the training
    error after refitting on the full training set. All other metrics are computed on the test set.
    """
    records = []
    for rank, candidate in enumerate(_compare_model_families(spark, source), start=1):
        search = candidate.tuned.search
        records.append(
            (
                candidate.family,
                candidate.training["n_rows"],
                candidate.test["n_rows"],
                ", ".join(
                    f"{name}={value}"
                    for name, value in search.best.parameters().items()
                ),
                search.rmse[search.best],
                candidate.training["rmse"],
                *(candidate.test[metric] for metric in REGRESSION_METRICS),
                rank,
            )
        )
    return create_local_df(
        spark,
        records,
        "family string, n_train bigint, n_test bigint, best_params string, cv_rmse double, train_rmse double,"
        " rmse double, mse double, mae double, r2 double, place int",
    )


def winning_models(spark: SparkSession, source: str) -> DataFrame:
    """Return each family's best hyperparameters and its mean, min and max absolute percentage error on the test set.

    Hyperparameters that do not apply to a family are null.
    """
    figures = {
        candidate.family: candidate.tuned.search.best.parameters() | candidate.test
        for candidate in _compare_model_families(spark, source)
    }
    return _build_family_summary(
        spark, figures, f"{HYPERPARAMETER_SCHEMA}, {PERCENT_ERROR_SCHEMA}"
    )


def best_params(spark: SparkSession, source: str) -> DataFrame:
    """The setting that wins each family's cross-validation, as typed values from which it can be fitted again.

    A parameter that a family does not have is null. Every setting's mean RMSE over the folds is reported.
    """
    figures = {}
    for family, search in search_families(
        load_modelling_listings(spark, source), NARROW_FEATURES, LABEL, FAMILIES, SPLIT
    ).items():
        publish_report(f"{family} cross-validation", search.records())
        figures[family] = search.best.parameters() | {
            "cv_rmse": search.rmse[search.best]
        }
    return _build_family_summary(
        spark, figures, f"{HYPERPARAMETER_SCHEMA}, cv_rmse double"
    )


def model_error_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each tuned family's mean, min and max absolute percentage error on the test set.

    Percentage error is undefined for a price of 0, so ``n_used`` excludes those rows. Errors are null if none remain.
    """
    figures = {
        candidate.family: candidate.test
        for candidate in _compare_model_families(spark, source)
    }
    return _build_family_summary(
        spark, figures, f"n_used bigint, {PERCENT_ERROR_SCHEMA}"
    )


def forest_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Compute the random forest's test errors by predicted price band for the calibration chart.

    A ``bias`` far from 0 indicates systematic over- or underprediction in that band.
    """
    imputed_df, n_rows = _load_filled_with_count(spark, source)
    band_start = floor(col("prediction") / PRICE_BAND_WIDTH) * PRICE_BAND_WIDTH
    metrics = ["n_rows", "bias", "rmse", "mae", "mean_abs_pct"]
    with split_once(
        filter_modelling_listings(imputed_df),
        n_rows,
        SPLIT,
        [*NARROW_FEATURES.columns, LABEL],
    ) as (listings, split):
        forest = TreeLearner(listings, NARROW_FEATURES, LABEL, [FOREST], split).fit(
            FOREST
        )
        predictions = forest.predict(listings.filter(~split.is_training())).withColumn(
            "band_start", band_start
        )
        return checkpoint(
            evaluate(predictions, LABEL, "prediction", metrics, by=["band_start"])
        )


def high_price_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each test listing is priced above the training median.

    Uses an unregularised logistic regression on year and mileage. Probabilities are floored at ``MIN_PROBABILITY``.
    """
    labelled_df = filled_listings(spark, source).filter(col(LABEL).isNotNull())
    train_df = labelled_df.filter(SPLIT.is_training())
    is_high = col(LABEL) > Frequencies.count(train_df, [LABEL]).medians()[LABEL]
    probability = greatest(
        fit_logistic(train_df, IMPUTED_COLUMNS, is_high).probability(),
        lit(MIN_PROBABILITY),
    )
    return (
        labelled_df.filter(~SPLIT.is_training())
        .select(KEY, is_high.alias("is_high"), probability.alias("probability"))
        .withColumn("predicted_high", col("probability") > 0.5)
    )


def _load_filled_with_count(spark: SparkSession, source: str) -> tuple[DataFrame, int]:
    """Return the imputed listings and their row count, which is computed in the same pass as the means."""
    listings = LISTINGS.read(spark, source)
    imputer, n_rows = MeanFill.fit_and_count(listings, IMPUTED_COLUMNS)
    return imputer.apply(listings), n_rows


def _compare_model_families(spark: SparkSession, source: str) -> list[CandidateModel]:
    imputed_df, n_rows = _load_filled_with_count(spark, source)
    modelling_df = filter_modelling_listings(
        require_complete(imputed_df, IMPUTED_COLUMNS)
    )
    with split_once(modelling_df, n_rows, SPLIT, [*NARROW_FEATURES.columns, LABEL]) as (
        listings,
        split,
    ):
        ranking = compare_families(listings, NARROW_FEATURES, LABEL, FAMILIES, split)
    for candidate in ranking:
        publish_report(
            f"{candidate.family} cross-validation", candidate.tuned.search.records()
        )
        publish_report(
            f"{candidate.family} test errors",
            {name: value for name, value in candidate.test.items() if name != "n_used"},
        )
    return ranking


def _build_family_summary(
    spark: SparkSession, figures: Mapping[str, Mapping], columns: str
) -> DataFrame:
    """Build one row per model family from ``figures``, selecting the fields in the DDL schema ``columns``."""
    field_names = StructType.fromDDL(columns).names
    records = [
        (family, *map(values.get, field_names)) for family, values in figures.items()
    ]
    return create_local_df(spark, records, f"family string, {columns}")


def _moments_with_scores(
    listings: DataFrame, features: Features
) -> tuple[Projection, GroupedMoments]:
    """Return the PCA projection and per-fold moments of price and ``features``, which may include PCA scores.

    Both are derived from a single aggregation of price count, mean and variance, grouped by fold and feature values.
    """
    agg_exprs = (
        count("*").alias("n"),
        avg(LABEL).alias(LABEL),
        var_pop(LABEL).alias("spread"),
    )
    aggregated_df = checkpoint(
        listings.groupBy(
            *WIDE_FEATURES.columns, SPLIT.training_fold().alias("fold")
        ).agg(*agg_exprs)
    )
    pca = fit_wide_pca(
        aggregated_df, WIDE_FEATURES, len(PCA_FEATURES.numeric), weight="n"
    )
    publish_report(
        "variance shares",
        {f"pc{component}": ratio for component, _, ratio in pca.components.explained()},
    )
    projected_df = pca.projection.apply(aggregated_df, PCA_FEATURES.numeric)
    return pca.projection, collect_moments(
        projected_df, features.plus(LABEL), col("fold"), "n", {LABEL: "spread"}
    )


def _tune_and_evaluate_trees(
    listings: DataFrame, grid: Sequence[TreeSetting]
) -> DataFrame:
    return _evaluate_best_model(
        listings, TreeLearner(listings, NARROW_FEATURES, LABEL, grid, SPLIT).tune(grid)
    )


def _evaluate_best_model(listings: DataFrame, tuning_result: TuningResult) -> DataFrame:
    publish_report("cross-validation", tuning_result.search.records())
    return _test(listings, tuning_result.model)


def _test(listings: DataFrame, model: Regressor) -> DataFrame:
    """Score the test set once, checkpointing the predictions for reuse in the reported metrics and the result."""
    predictions = checkpoint(
        model.predict(listings.filter(~SPLIT.is_training())).select(
            KEY, LABEL, "prediction"
        )
    )
    metrics_df = evaluate(
        predictions, LABEL, "prediction", [*REGRESSION_METRICS, *PERCENT_METRICS]
    )
    publish_report("test errors", metrics_df.first().asDict())
    return prediction_report(predictions, KEY, LABEL)
