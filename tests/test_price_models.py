from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from forecourt.ml.linear import LinearSetting
from forecourt.ml.logistic import fit_logistic
from forecourt.ml.trees.learner import TreeLearner
from forecourt.ml.trees.setting import TreeSetting
from forecourt.plans import explanations, feed, price_models, searches, validation
from forecourt.plans.adverts import (
    FOREST,
    NARROW_FEATURES,
    SPLIT,
    load_modelling_listings,
)
from forecourt.reporting import capture_reports
from tests import brute_force

HOLDOUT_JOBS = [
    price_models.linear_price_model,
    price_models.pca_price_model,
    price_models.forest_price_model,
    price_models.tree_price_model,
    price_models.boosted_price_model,
]


@cache
def run_and_check(spark, source, job):
    """Run the job, validate its predictions and metrics on the test set, and return the predictions and reports."""
    listings = brute_force.modelled(source)
    with capture_reports() as reports:
        result = job(spark, source).toPandas().set_index("listing_id").sort_index()
    test_pdf = listings[~listings.training].sort_index()
    assert list(result.index) == list(test_pdf.index)
    assert list(result.price) == list(test_pdf.price)
    assert np.isfinite(result.prediction).all()
    features = [
        test_pdf[name] for name in brute_force.NUMERIC + brute_force.CATEGORICAL
    ]
    assert (result.prediction.groupby(features).nunique() == 1).all()
    error = result.prediction - result.price
    np.testing.assert_allclose(
        result.per_error, 100 * error / result.price.replace(0, np.nan)
    )
    assert reports["test errors"] == pytest.approx(
        {
            "rmse": np.sqrt(np.mean(error**2)),
            "mse": np.mean(error**2),
            "mae": error.abs().mean(),
            "r2": (
                1 - np.mean(error**2) / result.price.var(ddof=0)
                if result.price.nunique() > 1
                else None
            ),
            "mean_abs_pct": result.per_error.abs().mean(),
            "min_abs_pct": result.per_error.abs().min(),
            "max_abs_pct": result.per_error.abs().max(),
        }
    )
    return result.prediction, reports


@pytest.fixture
def adverts(source):
    return brute_force.modelled(source)


@pytest.fixture
def scores(adverts):
    X = brute_force.build_design_matrix(
        adverts, categorical=brute_force.CATEGORICAL + brute_force.NUMERIC
    )
    return X @ brute_force.components(X, 2)[1]


@pytest.mark.parametrize("source", ["small", "dealership"], indirect=True)
def test_linear_model_is_close_to_least_squares(spark, source, adverts):
    _, reports = run_and_check(spark, source, price_models.linear_price_model)
    expected = brute_force.holdout_rmse(
        adverts, brute_force.build_design_matrix(adverts)
    )
    assert reports["test errors"]["rmse"] == pytest.approx(expected, rel=1e-3)
    assert len(reports["cross-validation"]) == 18


@pytest.mark.parametrize("source", ["small", "dealership"], indirect=True)
def test_pca_model_is_close_to_least_squares_on_component_scores(
    spark, source, adverts, scores
):
    prediction, reports = run_and_check(spark, source, price_models.pca_price_model)
    expected = brute_force.predict_least_squares(
        scores, adverts.price, adverts.training
    )
    np.testing.assert_allclose(
        prediction, expected[prediction.index], atol=0.002 * adverts.price.std()
    )
    assert reports["variance shares"]["pc1"] > 0.99
    best = searches.pca_cv_results(spark, source).where("best").first()
    assert best.cv_rmse == pytest.approx(
        brute_force.five_fold_rmse(adverts, scores), rel=1e-3
    )


@pytest.mark.parametrize("source", ["small", "dealership"], indirect=True)
def test_pca_comparison_evaluates_both_variants_on_same_split(
    spark, source, adverts, scores
):
    baseline_row, pca_row = price_models.pca_comparison(spark, source).collect()
    split_sizes = (adverts.training.sum(), (~adverts.training).sum())
    X = brute_force.build_design_matrix(adverts)
    assert baseline_row == (
        "plain",
        *split_sizes,
        pytest.approx(brute_force.holdout_rmse(adverts, X), rel=1e-3),
        True,
    )
    assert pca_row == (
        "pca",
        *split_sizes,
        pytest.approx(brute_force.holdout_rmse(adverts, scores), rel=1e-3),
        False,
    )


@pytest.mark.parametrize(
    ("job", "bound"),
    [
        (price_models.forest_price_model, 0.9),
        (price_models.tree_price_model, 1.0),
        (price_models.boosted_price_model, 0.9),
    ],
)
@pytest.mark.parametrize("source", ["small", "dealership"], indirect=True)
def test_tree_models_outperform_linear_baseline(spark, source, adverts, job, bound):
    prediction, reports = run_and_check(spark, source, job)
    assert reports["test errors"]["rmse"] < bound * brute_force.holdout_rmse(
        adverts, adverts[brute_force.NUMERIC]
    )
    assert prediction.between(
        *adverts.price[adverts.training].agg(["min", "max"])
    ).all()


@pytest.mark.parametrize("source", ["awkward", "uniform"], indirect=True)
@pytest.mark.parametrize("job", HOLDOUT_JOBS, ids=lambda job: job.__name__)
def test_every_test_listing_is_scored_on_edge_case_data(spark, source, job):
    run_and_check(spark, source, job)


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        *((job, 0) for job in HOLDOUT_JOBS),
        (price_models.pca_comparison, 2),
        (price_models.model_leaderboard, 3),
        (price_models.forest_calibration, 0),
        (price_models.high_price_classifier, 0),
        (searches.linear_cv_results, 18),
        (searches.pca_cv_results, 18),
        (searches.holdout_grid_search, 18),
        (searches.tree_cv_results, 4),
        (searches.forest_cv_results, 45),
        (explanations.elastic_net_path, 18),
        (explanations.tree_nodes, 0),
        (explanations.forest_feature_importance, 4),
        (explanations.depreciation_curves, 0),
        (validation.learning_curve, 0),
        (feed.score_new_listings, 0),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_handles_empty_table(spark, empty, job, n_rows):
    assert len(job(spark, empty).collect()) == n_rows


@pytest.mark.parametrize("source", ["small", "dealership"], indirect=True)
def test_leaderboard_matches_standalone_model_jobs(spark, source, adverts):
    with capture_reports() as reports:
        leaderboard = (
            price_models.model_leaderboard(spark, source).orderBy("place").collect()
        )
    assert [row.place for row in leaderboard] == [1, 2, 3]
    assert [row.rmse for row in leaderboard] == sorted(row.rmse for row in leaderboard)
    for row in leaderboard:
        _, job_reports = run_and_check(
            spark, source, getattr(price_models, f"{row.family}_price_model")
        )
        assert (row.n_train, row.n_test) == (
            adverts.training.sum(),
            (~adverts.training).sum(),
        )
        assert row.cv_rmse == pytest.approx(
            min(trial["rmse"] for trial in job_reports["cross-validation"])
        )
        assert row.train_rmse < row.cv_rmse * 1.01
        assert all(
            row[name] == pytest.approx(job_reports["test errors"][name])
            for name in ("rmse", "mse", "mae", "r2")
        )
        assert reports[f"{row.family} test errors"] == pytest.approx(
            job_reports["test errors"] | {"n_rows": row.n_test}
        )
        assert len(reports[f"{row.family} cross-validation"]) == len(
            job_reports["cross-validation"]
        )


def test_best_models_include_hyperparameters_and_percentage_errors(
    spark, small, monkeypatch
):
    param_grids = {
        "linear": [LinearSetting(0.5, 0.7)],
        "tree": [TreeSetting("tree", depth, 16) for depth in (1, 5)],
    }
    monkeypatch.setattr(price_models, "FAMILIES", param_grids)
    with capture_reports() as reports:
        linear, tree = sorted(price_models.winning_models(spark, small).collect())
    assert linear[:7] == ("linear", 0.5, 0.7, True, None, None, None)
    assert tree[:7] == ("tree", None, None, None, None, 5, 16)
    assert (
        tree.min_abs_pct
        < tree.mean_abs_pct
        == reports["tree test errors"]["mean_abs_pct"]
        < tree.max_abs_pct
    )


def test_forest_has_low_bias_in_well_populated_price_bands(spark, medium):
    bands = price_models.forest_calibration(spark, medium).toPandas()
    assert bands.n_rows.sum() == (~brute_force.modelled(medium).training).sum()
    large_bands = bands[bands.n_rows >= 300]
    assert len(large_bands) > 5
    assert (large_bands.bias.abs() < 0.25 * large_bands.rmse).all()


def test_calibration_bands_aggregate_forest_test_predictions(spark, awkward):
    df = load_modelling_listings(spark, awkward)
    forest = TreeLearner(df, NARROW_FEATURES, "price", [FOREST], SPLIT).fit(FOREST)
    scored = forest.predict(df.where(~SPLIT.is_training())).toPandas()
    expected = (
        (scored.prediction - scored.price)
        .groupby(scored.prediction // 2500 * 2500)
        .agg(["size", "mean"])
    )
    bands = (
        price_models.forest_calibration(spark, awkward).orderBy("band_start").toPandas()
    )
    np.testing.assert_allclose(
        bands[["band_start", "n_rows", "bias"]], expected.reset_index()
    )


@pytest.mark.parametrize("source", ["medium", "awkward"], indirect=True)
def test_classifier_maximises_likelihood(spark, source):
    pdf = brute_force.filled(source).dropna(subset="price").sort_index()
    is_high = pdf.price > pdf.price[pdf.training].median()
    features = pdf[brute_force.NUMERIC]
    X = np.column_stack(
        [np.ones(len(pdf)), (features - features.mean()) / features.std()]
    )
    weights, X_train = np.zeros(3), X[pdf.training]
    for _ in range(400):
        probability = (1 + np.tanh(X_train @ weights / 2)) / 2
        hessian = (X_train.T * probability * (1 - probability)) @ X_train
        weights += (
            np.linalg.solve(hessian, X_train.T @ (is_high[pdf.training] - probability))
            / 4
        )
    expected = np.maximum((1 + np.tanh(X[~pdf.training] @ weights / 2)) / 2, 1e-6)

    result = (
        price_models.high_price_classifier(spark, source)
        .orderBy("listing_id")
        .toPandas()
    )
    assert list(result.is_high) == list(is_high[~pdf.training])
    np.testing.assert_allclose(result.probability, expected, rtol=1e-8)
    assert list(result.predicted_high) == list(expected > 0.5)


@pytest.mark.parametrize("outcome", ["x >= 10", "true", "false"])
def test_classifier_handles_data_without_unique_optimum(spark, outcome):
    df = spark.range(20).selectExpr("id AS x", "2 * id AS twice", "7 AS constant")
    model = fit_logistic(df, df.columns, expr(outcome))
    for expected, probability in df.select(
        expr(outcome), model.probability()
    ).collect():
        assert probability == pytest.approx(float(expected), abs=0.01)


@pytest.mark.parametrize("source", ["small", "awkward"], indirect=True)
def test_new_listings_are_scored_with_saved_model(spark, source, tmp_path):
    train_pdf = brute_force.modelled(source)
    listings = pd.read_parquet(f"{source}/listings.parquet")
    messages = pd.read_parquet(f"{source}/listing_feed.parquet").drop_duplicates(
        "message_id"
    )
    messages = (
        messages.set_index("message_id")
        .sort_index()
        .fillna(np.trunc(listings[brute_force.NUMERIC].mean()))
    )
    with capture_reports() as reports:
        result = (
            feed.score_new_listings(spark, source, str(tmp_path))
            .toPandas()
            .set_index("message_id")
            .sort_index()
        )

    assert spark.table("priced_messages").count() == len(messages)
    assert (result[brute_force.NUMERIC] == messages[brute_force.NUMERIC]).all(axis=None)
    has_known_levels = messages.fuel_type.isin(
        train_pdf.fuel_type
    ) & messages.transmission.isin(train_pdf.transmission)
    assert (
        list(result.scored) == list(has_known_levels) == list(result.prediction.notna())
    )
    assert (
        result.prediction.dropna()
        .between(train_pdf.price.min(), train_pdf.price.max())
        .all()
    )

    rescored_df = feed.Pricer.load(spark, reports["stored model"]).price(
        spark.read.parquet(f"{source}/listing_feed.parquet")
    )
    np.testing.assert_allclose(
        rescored_df.toPandas().groupby("message_id").prediction.first(),
        result.prediction,
    )
