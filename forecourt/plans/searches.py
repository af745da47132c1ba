"""Hyperparameter search results for each model family."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from forecourt.ml.linear import fit_linear, tune_linear
from forecourt.ml.moments import collect_moments
from forecourt.ml.resumable import score_resumably
from forecourt.ml.trees.learner import TreeLearner
from forecourt.ml.tuning import Search
from forecourt.plans.adverts import (
    FOREST_GRID,
    LABEL,
    LINEAR_GRID,
    NARROW_FEATURES,
    NUMERIC_FEATURES,
    SPLIT,
    TREE_GRID,
    filled_listings,
    load_modelling_listings,
)
from forecourt.plans.price_models import tune_on_components
from forecourt.session import create_local_df
from forecourt.storage import unfinished_folder


def linear_cv_results(spark: SparkSession, source: str) -> DataFrame:
    """Return the five-fold CV RMSE for each linear model parameter set, flagging the best."""
    search = tune_linear(
        load_modelling_listings(spark, source),
        NARROW_FEATURES,
        LABEL,
        LINEAR_GRID,
        SPLIT,
    ).search
    return _linear_search_to_df(spark, search, "cv_rmse")


def pca_cv_results(spark: SparkSession, source: str) -> DataFrame:
    """Return the five-fold CV RMSE for each linear model parameter set on two principal components, flagging the best."""
    _, tuned = tune_on_components(load_modelling_listings(spark, source))
    return _linear_search_to_df(spark, tuned.search, "cv_rmse")


def holdout_grid_search(spark: SparkSession, source: str) -> DataFrame:
    """Grid search the linear model on year and mileage, using a single 75/25 holdout instead of cross-validation."""
    labelled_df = filled_listings(spark, source).dropna(subset=LABEL)
    moments = collect_moments(
        labelled_df, NUMERIC_FEATURES.plus(LABEL), by=SPLIT.is_training()
    )
    train_moments = moments[True]
    test_moments = moments[False]
    terms = moments.predictors(NUMERIC_FEATURES)
    search = Search(
        {
            params: fit_linear(train_moments, terms, LABEL, params).rmse(test_moments)
            for params in LINEAR_GRID
        }
    )
    return _linear_search_to_df(spark, search, "holdout_rmse")


def tree_cv_results(spark: SparkSession, source: str) -> DataFrame:
    """Return the five-fold CV RMSE for each regression tree parameter set, flagging the best."""
    learner = TreeLearner(
        load_modelling_listings(spark, source), NARROW_FEATURES, LABEL, TREE_GRID, SPLIT
    )
    scores = learner.score_folds(TREE_GRID, SPLIT.folds)
    search = Search.from_folds(TREE_GRID, scores)
    n_train = scores[0].n_fit + scores[0].n_held
    return create_local_df(
        spark,
        [
            (params.max_depth, params.max_bins, n_train, rmse, params == search.best)
            for params, rmse in search.rmse.items()
        ],
        "max_depth int, max_bins int, n_train bigint, cv_rmse double, best boolean",
    )


def forest_cv_results(
    spark: SparkSession, source: str, work_dir: str | None = None
) -> DataFrame:
    """Return the per-fold RMSE for each random forest parameter set, flagging the best set.

    One fit runs per bin count and fold. Its scores are saved to ``work_dir`` (the warehouse by default)
    as soon as it finishes. After an interruption, the same call runs only the missing fits.
    """
    learner = TreeLearner(
        load_modelling_listings(spark, source),
        NARROW_FEATURES,
        LABEL,
        FOREST_GRID,
        SPLIT,
    )
    with (
        nullcontext(work_dir) if work_dir else unfinished_folder(spark, "forest-search")
    ) as folder:
        scores = score_resumably(learner, FOREST_GRID, folder)
    best_params = Search.from_folds(FOREST_GRID, scores).best
    return create_local_df(
        spark,
        [
            (params.num_trees, params.max_bins, *fold_result, params == best_params)
            for params, *fold_result in scores
        ],
        "num_trees int, max_bins int, fold int, n_fit bigint, n_held bigint, rmse double, best boolean",
    )


def _linear_search_to_df(spark: SparkSession, search: Search, error: str) -> DataFrame:
    return create_local_df(
        spark,
        [record.values() for record in search.records()],
        f"penalty double, l1_share double, fit_intercept boolean, {error} double, best boolean",
    )
