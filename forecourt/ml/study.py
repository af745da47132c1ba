"""Tune several model families on the same split and rank them on the test set."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from forecourt.functions.errors import (
    PERCENT_METRICS,
    REGRESSION_METRICS,
    error_metrics,
)
from forecourt.functions.splitting import Split
from forecourt.ml.features import Features
from forecourt.ml.linear import LinearSetting, cross_validate_linear
from forecourt.ml.moments import collect_moments
from forecourt.ml.trees.learner import TreeLearner
from forecourt.ml.trees.setting import TreeSetting
from forecourt.ml.tuning import Search, TuningResult, nulls_last_key
from forecourt.session import map_concurrently

METRICS = ("n_rows", *REGRESSION_METRICS, "n_used", *PERCENT_METRICS)

ParamGrids = Mapping[str, Sequence[LinearSetting] | Sequence[TreeSetting]]


@dataclass(frozen=True)
class CandidateModel:
    """A tuned model family with its ``METRICS`` on the training and test sets."""

    family: str
    tuned: TuningResult
    training: dict[str, float | None]
    test: dict[str, float | None]


def search_families(
    df: DataFrame, features: Features, label: str, grids: ParamGrids, split: Split
) -> dict[str, Search]:
    """Cross-validate each family's grid on the same training folds, without refitting the best tree models."""
    linear, trees = _cross_validate(
        df, features, label, grids, split, TreeLearner.search
    )
    return {
        family: linear[family].search if family in linear else trees[family]
        for family in grids
    }


def compare_families(
    df: DataFrame, features: Features, label: str, grids: ParamGrids, split: Split
) -> list[CandidateModel]:
    """Cross-validate each family's grid on the training set and return the families by ascending test RMSE.

    The data is scanned at most four times, regardless of the number of families or grid size: once each
    for the linear moments, tree binning, tree cell aggregation, and evaluation of all the best models.
    """
    linear, trees = _cross_validate(df, features, label, grids, split, TreeLearner.tune)
    tuned = linear | trees
    scored_df = df.withColumn("_training", split.is_training())
    metric_structs = []
    for i, family in enumerate(grids):
        scored_df = tuned[family].model.predict(scored_df, f"_prediction_{i}")
        metric_structs.append(
            struct(*error_metrics(label, f"_prediction_{i}", METRICS))
        )
    metrics = {
        (family, is_training): metrics_row.asDict()
        for is_training, *family_metrics in scored_df.groupBy("_training")
        .agg(*metric_structs)
        .collect()
        for family, metrics_row in zip(grids, family_metrics, strict=True)
    }
    empty_metrics = dict.fromkeys(METRICS) | {"n_rows": 0, "n_used": 0}
    candidates = [
        CandidateModel(
            family,
            tuned[family],
            *(
                metrics.get((family, is_training), empty_metrics)
                for is_training in (True, False)
            ),
        )
        for family in grids
    ]
    return sorted(
        candidates, key=lambda candidate: nulls_last_key(candidate.test["rmse"])
    )


def _cross_validate[R](
    df: DataFrame,
    features: Features,
    label: str,
    grids: ParamGrids,
    split: Split,
    tree_search_fn: Callable[[TreeLearner, Sequence[TreeSetting]], R],
) -> tuple[dict[str, TuningResult], dict[str, R]]:
    """Tune the linear families and apply ``tree_search_fn`` to each tree family, concurrently."""
    spark = df.sparkSession
    linear_grids = {
        family: grid
        for family, grid in grids.items()
        if isinstance(grid[0], LinearSetting)
    }
    tree_grids = {
        family: grid for family, grid in grids.items() if family not in linear_grids
    }

    def tune_linear_families() -> dict[str, TuningResult]:
        if not linear_grids:
            return {}
        fold_moments = collect_moments(
            df, features.plus(label), by=split.training_fold()
        )
        return {
            family: cross_validate_linear(
                spark, fold_moments, features, label, grid, split.folds
            )
            for family, grid in linear_grids.items()
        }

    def search_tree_families() -> dict[str, R]:
        if not tree_grids:
            return {}
        learner = TreeLearner(
            df,
            features,
            label,
            [params for grid in tree_grids.values() for params in grid],
            split,
        )
        results = map_concurrently(
            spark, lambda grid: tree_search_fn(learner, grid), tree_grids.values()
        )
        return dict(zip(tree_grids, results, strict=True))

    return tuple(
        map_concurrently(
            spark, lambda job: job(), [tune_linear_families, search_tree_families]
        )
    )
