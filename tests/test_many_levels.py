"""Tests that the models encode every level of high-cardinality free-text columns as its own feature."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from forecourt.functions.columns import index_of
from forecourt.ml import pca
from forecourt.ml.moments import collect_moments
from forecourt.plans import components, explanations, price_models
from forecourt.plans.adverts import NARROW_FEATURES, load_encodable_listings
from tests import brute_force
from tests.test_price_models import run_and_check


@pytest.fixture(scope="module")
def adverts(misspelt):
    return brute_force.modelled(misspelt)


def test_linear_model_is_close_to_least_squares(spark, misspelt, adverts):
    prediction, _ = run_and_check(spark, misspelt, price_models.linear_price_model)
    # A listing whose level occurs only once is fitted exactly, so it does not affect the other predictions.
    repeated = adverts[adverts.fuel_type.duplicated(keep=False)]
    expected = brute_force.predict_least_squares(
        brute_force.build_design_matrix(repeated), repeated.price, repeated.training
    )[~repeated.training]
    np.testing.assert_allclose(
        prediction[expected.index], expected, atol=0.01 * adverts.price.std()
    )


def test_tree_outperforms_linear_baseline_and_splits_on_rare_levels(
    spark, misspelt, adverts
):
    _, reports = run_and_check(spark, misspelt, price_models.tree_price_model)
    assert reports["test errors"]["rmse"] < 0.1 * brute_force.holdout_rmse(
        adverts, adverts[brute_force.NUMERIC]
    )
    assert "fuel_type=Diesel 7" in {
        node.feature for node in explanations.tree_nodes(spark, misspelt).collect()
    }


def test_scaled_pca_loadings_are_eigenvectors_of_full_correlation_matrix(
    spark, misspelt, adverts
):
    X = brute_force.build_design_matrix(adverts)
    X_scaled = ((X - X.mean()) / X.std()).to_numpy()
    result = components.scaled_pca_loadings(spark, misspelt).toPandas()
    loadings = (
        result.pivot(index="feature", columns="component", values="loading")
        .loc[X.columns]
        .to_numpy()
    )
    variances = result.groupby("component").variance_share.first().to_numpy() * len(
        loadings
    )
    assert len(result) == 5 * X.shape[1] > 15_000
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(5), atol=1e-9)
    np.testing.assert_allclose(
        X_scaled.T @ (X_scaled @ loadings) / (len(X_scaled) - 1),
        loadings * variances,
        atol=1e-8,
    )


def test_iterative_pca_matches_dense_solver(spark, medium, monkeypatch):
    df = load_encodable_listings(spark, medium).withColumn(
        "fuel_type", expr("concat(fuel_type, mileage % 40)")
    )
    moments = collect_moments(df, NARROW_FEATURES).pooled()
    expected = pca.principal_components(moments, 5, standardise=True)
    monkeypatch.setattr(pca, "MAX_DENSE_TERMS", 0)
    actual = pca.principal_components(moments, 5, standardise=True)
    np.testing.assert_allclose(actual.variances, expected.variances)
    np.testing.assert_allclose(actual.loadings, expected.loadings, atol=1e-7)


def test_index_of_matches_exactly_at_high_cardinality(spark):
    levels = ["", " ", "\u00e9", "e\u0301", '"\\', "\U0001f697", *map(str, range(3000))]
    df = spark.createDataFrame(
        [[level] for level in [*levels, "other", None]], "level string"
    )
    actual = [index for (index,) in df.select(index_of(col("level"), levels)).collect()]
    assert actual == [*range(len(levels)), None, None]
