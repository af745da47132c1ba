from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql.functions import avg, col, lit, when

from forecourt import storage
from forecourt.ml.features import Features
from forecourt.ml.resumable import score_resumably
from forecourt.ml.study import compare_families
from forecourt.ml.trees import learner as learner_module
from forecourt.ml.trees import model as model_module
from forecourt.ml.trees.learner import TreeLearner
from forecourt.ml.trees.model import TreeModel
from forecourt.ml.trees.setting import TreeSetting
from forecourt.operators.evaluation import evaluate
from forecourt.plans import explanations, searches
from forecourt.plans.adverts import NARROW_FEATURES, SPLIT, load_modelling_listings
from tests import brute_force

SHALLOW_TREE = TreeSetting("tree", max_depth=4, max_bins=16)
SMALL_FOREST = TreeSetting("forest", max_depth=8, max_bins=16, num_trees=10)
SHORT_BOOSTING = TreeSetting(
    "boosted", max_depth=2, max_bins=16, num_trees=4, step_size=0.3
)


@pytest.fixture(scope="module")
def adverts(spark, small):
    return load_modelling_listings(spark, small)


@pytest.fixture(scope="module")
def learner(adverts):
    return TreeLearner(
        adverts, NARROW_FEATURES, "price", [SHALLOW_TREE, SMALL_FOREST], SPLIT
    )


def collect_predictions(model, df):
    return dict(model.predict(df).select("listing_id", "prediction").collect())


def test_step_function_is_fitted_with_single_split(spark):
    df = spark.range(10).selectExpr("id AS x", "IF(id < 5, 10, 20) AS y")
    model = TreeLearner(df, Features(("x",)), "y", [SHALLOW_TREE]).fit(SHALLOW_TREE)
    assert sorted(model.readable_nodes().drop("tree").collect()) == [
        (1, "x", 4.0, 10, 15.0),
        (2, None, None, 5, 10.0),
        (3, None, None, 5, 20.0),
    ]


@pytest.mark.parametrize("source", ["small", "awkward", "uniform"], indirect=True)
def test_every_node_has_correct_statistics_and_best_split(spark, source):
    listings_pdf = brute_force.modelled(source)
    features = brute_force.build_design_matrix(listings_pdf)
    price = listings_pdf.price.to_numpy()
    nodes = sorted(explanations.tree_nodes(spark, source).collect())
    splits = sorted({(node.feature, node.threshold) for node in nodes if node.feature})
    left_masks = np.array(
        [features[feature] <= threshold for feature, threshold in splits]
    ).reshape(-1, len(price))
    assert all(sum(feature == name for feature, _ in splits) <= 39 for name in features)

    rows_by_node = {1: np.arange(len(price))}
    for node in nodes:
        rows = rows_by_node.pop(node.node)
        assert (node.n_rows, node.mean_price) == (
            len(rows),
            pytest.approx(price[rows].mean()),
        )
        n_left = left_masks[:, rows].sum(axis=1)
        residual_sums = left_masks[:, rows] @ (price[rows] - node.mean_price)
        gains = residual_sums**2 / np.maximum(n_left * (len(rows) - n_left), 1)
        if node.feature is None:
            assert node.node >= 2**20 or gains.max(initial=0) < 1e-9
            continue
        split_index = splits.index((node.feature, node.threshold))
        assert node.node < 2**20
        assert gains[split_index] == pytest.approx(gains.max())
        left_mask = left_masks[split_index, rows]
        rows_by_node |= {
            2 * node.node: rows[left_mask],
            2 * node.node + 1: rows[~left_mask],
        }
    assert not rows_by_node


@pytest.mark.parametrize(
    "setting", [SHALLOW_TREE, SHORT_BOOSTING], ids=lambda setting: setting.kind
)
def test_weighted_cell_fit_matches_row_level_mllib_predictions_and_rmse(
    spark, adverts, learner, small, setting
):
    pdf = brute_force.modelled(small)
    features = brute_force.build_design_matrix(pdf)
    for name, thresholds in learner.grids[setting.max_bins].thresholds.items():
        features[name] = np.searchsorted(thresholds, features[name])
    records = zip(
        pdf.index,
        map(Vectors.dense, features.to_numpy()),
        pdf.price,
        pdf.fold.where(pdf.training, -1),
    )
    df = (
        spark.createDataFrame(records, ["listing_id", "features", "label", "fold"])
        .coalesce(1)
        .cache()
    )
    estimator = (
        DecisionTreeRegressor()
        if setting.kind == "tree"
        else GBTRegressor(maxIter=4, stepSize=0.15)
    )
    estimator.setMaxDepth(setting.max_depth)

    expected = (
        estimator.fit(df.where("fold >= 0"))
        .transform(df)
        .select("listing_id", "prediction")
    )
    assert collect_predictions(learner.fit(setting), adverts) == pytest.approx(
        dict(expected.collect())
    )
    validation_df = estimator.fit(df.where("fold NOT IN (-1, 2)")).transform(
        df.where("fold = 2")
    )
    expected = evaluate(
        validation_df, "label", "prediction", ["n_rows", "rmse"]
    ).first()
    assert learner.score_folds([setting], [2])[0][-2:] == pytest.approx(tuple(expected))


def test_each_forest_tree_is_trained_on_bootstrap_sample_of_rows(spark, monkeypatch):
    monkeypatch.setattr(learner_module, "LONGEST_RUN", 7)
    df = spark.range(100).selectExpr("0 AS x", "IF(id < 3, 99999, 0) AS y")
    setting = SMALL_FOREST._replace(num_trees=60)
    roots = (
        TreeLearner(df, Features(("x",)), "y", [setting])
        .fit(setting)
        .readable_nodes()
        .toPandas()
    )
    n_outliers = roots.value * roots.n_rows / 99999
    np.testing.assert_allclose(n_outliers, n_outliers.round(), atol=1e-9)
    assert (
        n_outliers.mean(),
        roots.n_rows.mean(),
        roots.n_rows.std(),
    ) == pytest.approx((3, 100, 10), rel=0.25)


def test_fits_single_row(spark):
    df = spark.range(1).selectExpr("'only' AS level", "5 AS y")
    grid = [SHALLOW_TREE, SHORT_BOOSTING]
    learner = TreeLearner(df, Features((), ("level",)), "y", grid)
    assert [
        learner.fit(setting).predict(df).first().prediction for setting in grid
    ] == [5, 5]


@pytest.mark.parametrize(
    "largest", [SHALLOW_TREE, SHORT_BOOSTING], ids=lambda setting: setting.kind
)
def test_scores_from_shared_trees_match_separate_fits(adverts, learner, largest):
    smaller = largest._replace(
        max_depth=largest.max_depth - 1, num_trees=max(largest.num_trees - 2, 1)
    )
    shared_scores = learner.score_folds([smaller, largest], [0, 3])
    separate_scores = learner.score_folds([smaller], [0, 3]) + learner.score_folds(
        [largest], [0, 3]
    )
    assert shared_scores == separate_scores
    assert shared_scores[0].rmse != shared_scores[2].rmse


def test_smaller_forest_is_scored_using_first_trees_of_largest(adverts, learner):
    smaller = SMALL_FOREST._replace(num_trees=4)
    validation_df = adverts.where(SPLIT.training_fold() == 3)
    scores = learner.score([smaller, SMALL_FOREST], 3)
    with learner._grown(SMALL_FOREST, 3) as forest:
        for setting, *_, rmse in scores:
            model = TreeModel(
                setting,
                forest.grid,
                forest.nodes.where(col("tree") < setting.num_trees),
            )
            assert rmse == pytest.approx(
                evaluate(model.predict(validation_df), "price", "prediction", ["rmse"])
                .first()
                .rmse
            )
    assert scores[0].rmse != scores[1].rmse


def with_perturbed_test_rows(adverts):
    changes = {
        "price": lit(0),
        "year": col("year") - 30,
        "mileage": col("mileage") * 3 + 1,
    }
    columns = {
        name: when(SPLIT.is_training(), col(name)).otherwise(expr)
        for name, expr in changes.items()
    }
    return adverts.withColumns(columns).repartition(5)


def test_forest_is_independent_of_partitioning_and_test_rows(adverts, learner):
    other = TreeLearner(
        with_perturbed_test_rows(adverts),
        NARROW_FEATURES,
        "price",
        [SMALL_FOREST],
        SPLIT,
    )
    assert other.grids == learner.grids
    assert sorted(other.fit(SMALL_FOREST).nodes.collect()) == sorted(
        learner.fit(SMALL_FOREST).nodes.collect()
    )


def test_tuning_is_independent_of_test_rows(adverts):
    grids = {
        "tree": [SHALLOW_TREE, SHALLOW_TREE._replace(max_bins=9)],
        "forest": [SMALL_FOREST],
    }

    def compute_scores(df):
        ranking = compare_families(
            df, NARROW_FEATURES, "price", grids, replace(SPLIT, n_folds=2)
        )
        scores = {
            setting: rmse
            for entry in ranking
            for setting, rmse in entry.tuned.search.rmse.items()
        }
        return scores | {
            ("training", entry.tuned.search.best): entry.training["rmse"]
            for entry in ranking
        }

    assert compute_scores(with_perturbed_test_rows(adverts)) == pytest.approx(
        compute_scores(adverts), rel=1e-12
    )


def test_forest_prediction_matches_mean_of_manual_tree_traversals(
    adverts, learner, small
):
    model = learner.fit(SMALL_FOREST)
    nodes = {(node.tree, node.node): node for node in model.readable_nodes().collect()}
    predictions = collect_predictions(model, adverts)
    for listing_id, features in (
        brute_force.build_design_matrix(brute_force.modelled(small))
        .to_dict("index")
        .items()
    ):
        leaf_values = []
        for tree in range(SMALL_FOREST.num_trees):
            node = nodes[tree, 1]
            while node.feature:
                node = nodes[
                    tree, 2 * node.node + (features[node.feature] > node.threshold)
                ]
            leaf_values.append(node.value)
        assert predictions[listing_id] == pytest.approx(np.mean(leaf_values))


def test_reloaded_model_predictions_match_with_cells_split_across_tasks(
    spark, adverts, learner, tmp_path, monkeypatch
):
    model = learner.fit(SMALL_FOREST)
    expected = collect_predictions(model, adverts)
    model.save(str(tmp_path / "forest"))
    monkeypatch.setattr(model_module, "CELLS_PER_TASK", 300)
    assert collect_predictions(
        TreeModel.load(spark, str(tmp_path / "forest")), adverts
    ) == pytest.approx(expected)
    assert model.predict(adverts.limit(0)).isEmpty()
    with pytest.raises(FileNotFoundError):
        TreeModel.load(spark, str(tmp_path / "nothing"))


@pytest.mark.parametrize(
    "mistake",
    [{"kind": "forrest"}, {"max_depth": 31}, {"max_bins": 1}, {"num_trees": 2}],
)
def test_rejects_invalid_hyperparameters(adverts, mistake):
    with pytest.raises(ValueError, match="tree"):
        TreeLearner(
            adverts, NARROW_FEATURES, "price", [SHALLOW_TREE._replace(**mistake)]
        )


@pytest.mark.parametrize("name", ["year", "price"])
def test_rejects_null_features_and_labels(adverts, name):
    df_with_nulls = adverts.withColumn(name, when(col("mileage") > 1000, col(name)))
    with pytest.raises(PySparkException, match=f"{name} has a missing"):
        TreeLearner(df_with_nulls, NARROW_FEATURES, "price", [SHALLOW_TREE])


def test_unseen_category_gets_no_prediction(adverts, learner):
    scored_df = learner.fit(SHALLOW_TREE).predict(
        adverts.withColumn("fuel_type", lit("Steam"))
    )
    assert scored_df.count() == adverts.count()
    assert evaluate(scored_df, "price", "prediction", ["n_rows"]).first().n_rows == 0


def test_interrupted_search_runs_only_remaining_fits_in_new_session(
    spark, small, monkeypatch
):
    monkeypatch.setattr(
        searches,
        "FOREST_GRID",
        [TreeSetting("forest", 3, bins, n) for bins in (5, 9) for n in (2, 3)],
    )
    original_score, fits, should_fail = TreeLearner.score, [], True

    def flaky_score(learner, settings, fold):
        if should_fail and settings[0].max_bins == 9 and fold >= 2:
            raise ConnectionError("lost the cluster")
        fits.append(scores := original_score(learner, settings, fold))
        return scores

    monkeypatch.setattr(TreeLearner, "score", flaky_score)
    with pytest.raises(ConnectionError):
        searches.forest_cv_results(spark, small)
    assert len(fits) == 7

    should_fail = False
    monkeypatch.setattr(
        storage, "shared_folder", lambda spark: "/a/scratch/folder/that/is/gone"
    )
    resumed_rows = searches.forest_cv_results(spark.newSession(), small).collect()
    assert len(fits) == 10
    expected = [
        (setting.num_trees, setting.max_bins, *metrics)
        for scores in fits
        for setting, *metrics in scores
    ]
    assert sorted(row[:-1] for row in resumed_rows) == sorted(expected)


def test_cached_scores_are_not_reused_for_different_data(adverts, tmp_path):
    def compute_rmse(df):
        learner = TreeLearner(
            df, NARROW_FEATURES, "price", [SHALLOW_TREE], replace(SPLIT, n_folds=2)
        )
        return np.array(
            [
                score.rmse
                for score in score_resumably(learner, [SHALLOW_TREE], str(tmp_path))
            ]
        )

    assert 2 * compute_rmse(adverts) == pytest.approx(
        compute_rmse(adverts.withColumn("price", col("price") * 2))
    )


@pytest.mark.parametrize("source", ["medium", "dealership"], indirect=True)
def test_tree_and_forest_searches_outperform_linear_baseline(spark, source):
    listings_pdf = brute_force.modelled(source)
    baseline_rmse = brute_force.five_fold_rmse(
        listings_pdf, listings_pdf[brute_force.NUMERIC]
    )
    fold_sizes = listings_pdf[listings_pdf.training].fold.value_counts()

    tree_results = searches.tree_cv_results(spark, source).toPandas()
    assert sorted(zip(tree_results.max_depth, tree_results.max_bins)) == [
        (20, 40),
        (20, 60),
        (30, 40),
        (30, 60),
    ]
    assert set(tree_results.n_train) == {fold_sizes.sum()}
    assert list(tree_results.cv_rmse[tree_results.best]) == [tree_results.cv_rmse.min()]
    assert tree_results.cv_rmse.max() < baseline_rmse

    forest_results = searches.forest_cv_results(spark, source).toPandas()
    assert (
        len(forest_results)
        == len(forest_results.drop_duplicates(["num_trees", "max_bins", "fold"]))
        == 45
    )
    assert list(forest_results.n_held) == list(forest_results.fold.map(fold_sizes))
    assert set(forest_results.n_fit + forest_results.n_held) == {fold_sizes.sum()}
    mean_rmse = forest_results.groupby(["num_trees", "max_bins"]).rmse.transform("mean")
    assert list(mean_rmse[forest_results.best]) == [mean_rmse.min()] * 5
    assert mean_rmse.max() < 0.9 * baseline_rmse


@pytest.mark.parametrize("source", ["medium", "dealership"], indirect=True)
def test_feature_importance_ranks_year_and_mileage_highest(spark, source):
    ranked = (
        explanations.forest_feature_importance(spark, source).orderBy("place").collect()
    )
    assert {row.feature for row in ranked[:2]} == {"year", "mileage"}
    assert {row.feature for row in ranked[2:]} == {"fuel_type", "transmission"}
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_partial_dependence_matches_mean_prediction_with_one_feature_fixed(
    adverts, learner
):
    model = learner.fit(SMALL_FOREST)
    curves = (
        model.partial_dependence(adverts)
        .where("above IS NOT NULL AND up_to IS NOT NULL")
        .collect()
    )
    for name in NARROW_FEATURES.numeric:
        point = min(point for point in curves if point.feature == name)
        scored_df = model.predict(adverts.withColumn(name, lit(point.up_to)))
        assert point.mean_prediction == pytest.approx(
            scored_df.agg(avg("prediction")).first()[0]
        )
        assert (
            point.n_rows
            == adverts.where(
                f"{name} > {point.above} AND {name} <= {point.up_to}"
            ).count()
        )


@pytest.mark.parametrize("source", ["medium", "dealership"], indirect=True)
def test_predicted_price_decreases_with_age_and_mileage(spark, source):
    curves = (
        explanations.depreciation_curves(spark, source)
        .orderBy("above")
        .toPandas()
        .groupby("feature")
    )
    assert set(curves.n_rows.sum()) == {len(brute_force.modelled(source))}
    price_change = curves.mean_prediction.last() - curves.mean_prediction.first()
    assert price_change["year"] > 0 > price_change["mileage"]
