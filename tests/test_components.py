import numpy as np
import pandas as pd
import pytest

from forecourt.ml import wide_pca
from forecourt.ml.features import Features
from forecourt.ml.moments import vector_moments
from forecourt.ml.pca import principal_components
from forecourt.plans import components
from tests import brute_force, samples

WIDE_LEVELS = brute_force.CATEGORICAL + brute_force.NUMERIC


@pytest.mark.parametrize("source", ["small", "awkward"], indirect=True)
def test_wide_pca_matches_dense_decomposition(spark, source):
    design_matrix = brute_force.build_design_matrix(
        brute_force.load_encodable_listings(source), categorical=WIDE_LEVELS
    )
    variances, loadings = brute_force.components(design_matrix, 5)

    explained = components.pca_explained_variance(spark, source).toPandas()
    assert list(explained.component) == [1, 2, 3, 4, 5]
    assert set(explained.n_features) == {design_matrix.shape[1]}
    np.testing.assert_allclose(explained.variance, variances, rtol=5e-4)
    np.testing.assert_allclose(
        explained.variance_share, variances / design_matrix.var().sum(), rtol=5e-4
    )

    scores = components.pca_project(spark, source).toPandas().set_index("listing_id")
    assert len(scores) == len(design_matrix)
    np.testing.assert_allclose(
        scores.loc[design_matrix.index], design_matrix @ loadings[:, :2], rtol=1e-4
    )
    assert abs(scores.pc1.corr(scores.pc2)) < 1e-6


def test_wide_pca_converges_when_rare_levels_dominate_components(spark, monkeypatch):
    monkeypatch.setattr(wide_pca, "HEAD_LEVELS", 0)
    rng = np.random.default_rng(3)
    dealer = rng.zipf(1.3, 2000) % 60
    pdf = pd.DataFrame({"x": rng.normal(0, 0.05, 2000), "dealer": dealer})
    pdf["town"] = 3 * dealer + rng.integers(0, 3, 2000)
    design_matrix = brute_force.build_design_matrix(pdf, ["x"], ["dealer", "town"])
    variances, loadings = brute_force.components(design_matrix, 3)

    df = spark.createDataFrame(pdf.reset_index())
    pca = wide_pca.fit_wide_pca(df, Features(("x",), ("dealer", "town")), 3)
    np.testing.assert_allclose(pca.components.variances, variances, rtol=5e-4)
    scores = (
        pca.projection.apply(df, ["a", "b", "c"])
        .orderBy("index")
        .toPandas()[["a", "b", "c"]]
    )
    np.testing.assert_allclose(scores, design_matrix @ loadings, atol=5e-3)


def test_scores_are_accurate_when_second_and_third_eigenvalues_are_close(
    spark, tmp_path
):
    listings = [listing | {"year": 2020} for listing in samples.dealership_listings()]
    source = samples.write_tables(tmp_path, listings=listings)
    design_matrix = brute_force.build_design_matrix(
        brute_force.load_encodable_listings(source), categorical=WIDE_LEVELS
    )
    scores = components.pca_project(spark, source).toPandas().set_index("listing_id")
    np.testing.assert_allclose(
        scores.loc[design_matrix.index],
        design_matrix @ brute_force.components(design_matrix, 2)[1],
        atol=1e-4,
    )


def test_small_variances_are_accurate_when_one_component_dominates(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {
            "x": rng.integers(-(2**31), 2**31, 400),
            "fuel": rng.choice(list("aaaabbbccd"), 400),
        }
    )
    pca = wide_pca.fit_wide_pca(
        spark.createDataFrame(pdf), Features(("x",), ("fuel",)), 5
    )
    variances, _ = brute_force.components(
        brute_force.build_design_matrix(pdf, ["x"], ["fuel"]), 5
    )
    np.testing.assert_allclose(pca.components.variances, variances, rtol=1e-4)


def test_pca_handles_constant_and_empty_tables(spark, uniform, empty):
    assert components.pca_explained_variance(spark, uniform).collect() == [
        (1, 2, 0, None),
        (2, 2, 0, None),
    ]
    assert components.pca_explained_variance(spark, empty).collect() == [
        (1, 2, None, None),
        (2, 2, None, None),
    ]
    assert components.pca_project(spark, uniform).count() == 49
    assert components.pca_project(spark, empty).isEmpty()
    assert components.scaled_pca_loadings(spark, uniform).isEmpty()
    assert components.scaled_pca_loadings(spark, empty).isEmpty()


@pytest.mark.parametrize("source", ["small", "dealership"], indirect=True)
def test_standardised_loadings_match_dense_decomposition(spark, source):
    design_matrix = brute_force.build_design_matrix(
        brute_force.load_encodable_listings(source)
    )
    variances, loadings = brute_force.components(design_matrix / design_matrix.std(), 5)
    result = components.scaled_pca_loadings(spark, source).toPandas()
    actual_loadings = result.pivot(
        index="feature", columns="component", values="loading"
    )
    assert set(actual_loadings.index) == set(design_matrix)
    np.testing.assert_allclose(
        actual_loadings.loc[design_matrix.columns], loadings, atol=1e-8
    )
    np.testing.assert_allclose(
        result.groupby("component").variance_share.first(),
        variances / design_matrix.shape[1],
    )


def test_dense_variances_match_numpy(spark, small):
    vectors = pd.DataFrame(
        np.stack(pd.read_parquet(f"{small}/embeddings.parquet").embedding)
    ).astype(float)
    variances, _ = brute_force.components(vectors, 5)
    result = components.dense_pca_variance(spark, small).toPandas()
    assert set(result.n_rows) == {len(vectors)}
    np.testing.assert_allclose(result.variance, variances)
    np.testing.assert_allclose(result.variance_share, variances / vectors.var().sum())


def test_dense_pca_skips_invalid_vectors_and_is_shift_invariant(spark):
    valid_vectors = [[1e9 + step, 1e9 + 2 * step] for step in (1.0, 2.0, 3.0)]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in invalid_vectors + valid_vectors], "v array<double>"
    )
    pca = principal_components(vector_moments(df, "v", 2), 5)
    assert pca.n_rows == 3
    assert pca.explained() == [(1, pytest.approx(5), pytest.approx(1)), (2, 0, 0)]
    assert principal_components(vector_moments(df, "v", 4), 1).explained() == [
        (1, None, None)
    ]
