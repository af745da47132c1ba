import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql.functions import col, expr

from forecourt.ml.features import Features, Term
from forecourt.ml.grouped_linear import fit_per_group
from forecourt.ml.linear import LinearSetting, fit_linear, tune_linear
from forecourt.ml.moments import Moments, collect_moments
from forecourt.ml.tuning import parameter_grid
from forecourt.plans import explanations, searches, validation
from forecourt.plans.adverts import NUMERIC_FEATURES, SPLIT, load_modelling_listings
from tests import brute_force, samples


def compute_moments(pdf: pd.DataFrame) -> Moments:
    centred = (pdf - pdf.mean()).to_numpy()
    return Moments(
        tuple(map(Term, pdf)), len(pdf), pdf.mean().to_numpy(), centred.T @ centred
    )


def assert_optimality_conditions(X, y, intercept, coefficients, params):
    """Assert that the elastic net optimality (KKT) conditions hold on the row-level data."""
    X = np.asarray(X, float)
    y = np.asarray(y, float)
    coefficients = np.asarray(coefficients)
    residuals = X @ coefficients + intercept - y
    if params.fit_intercept:
        assert residuals.mean() == pytest.approx(0, abs=1e-7 * y.std())
        X = X - X.mean(axis=0)
    feature_std = X.std(axis=0)
    l2_gradient = (
        params.penalty * (1 - params.l1_share) * feature_std**2 * coefficients / y.std()
    )
    gradient = X.T @ residuals / len(y) + l2_gradient
    l1_bound = params.penalty * params.l1_share * feature_std
    violation = np.where(
        coefficients == 0,
        np.abs(gradient) - l1_bound,
        np.abs(gradient + l1_bound * np.sign(coefficients)),
    )
    assert np.all(violation <= 1e-8 * np.sqrt(np.mean(X**2, axis=0)) * y.std())


@pytest.mark.parametrize(
    "categorical", [(), ("fuel_type",), ("fuel_type", "transmission", "year")]
)
def test_moments_match_one_hot_encoding(spark, awkward, categorical):
    features = Features(("year", "mileage", "price"), categorical)
    fold_moments = collect_moments(
        load_modelling_listings(spark, awkward).repartition(3),
        features,
        by=SPLIT.fold(),
    )
    listings = brute_force.modelled(awkward)
    X = brute_force.build_design_matrix(listings, features.numeric, categorical)
    assert [term.name for term in fold_moments.predictors(features)] == list(X)

    actual = fold_moments.pooled([1, 3]).take(fold_moments.predictors(features))
    expected = compute_moments(X[listings.fold.isin([1, 3])])
    assert actual.n == expected.n
    np.testing.assert_allclose(actual.mean, expected.mean, rtol=1e-12)
    np.testing.assert_allclose(
        actual.n * actual.covariance(), expected.scatter, rtol=1e-9, atol=1e-8
    )
    identity = np.eye(len(actual.terms))
    np.testing.assert_allclose(
        actual.n * actual.covariance_times(identity),
        expected.scatter,
        rtol=1e-9,
        atol=1e-8,
    )


def test_high_cardinality_fit_matches_one_hot_optimum(spark):
    df = spark.range(1500).selectExpr(
        "2010 + id % 13 AS year",
        "string(IF(id % 3 = 0, hash(id) % 100, id % 2)) AS fuel",
        "string(id % 7) AS gear",
    )
    df = df.withColumn(
        "price",
        expr("900 * year + pmod(hash(fuel), 300) + pmod(hash(year, fuel, gear), 900)"),
    )
    pdf = df.toPandas()
    moments = collect_moments(
        df, Features(("year", "price"), ("fuel", "gear"))
    ).pooled()
    terms = [term for term in moments.terms if term.column != "price"]
    X = pd.DataFrame(
        {
            f"{name}{level}": pdf[name] == level if level else pdf[name]
            for name, level in terms
        }
    )
    X = X.astype(float)
    for params in parameter_grid(
        LinearSetting,
        penalty=[0, 0.01, 3],
        l1_share=[0.5, 1],
        fit_intercept=[True, False],
    ):
        model = fit_linear(moments, terms, "price", params)
        assert_optimality_conditions(
            X, pdf.price, model.intercept, model.coefficients, params
        )
    X_scaled = (X - X.mean()) / X.std()
    min_norm_solution = (
        np.linalg.lstsq(X_scaled, pdf.price - pdf.price.mean(), rcond=1e-9)[0] / X.std()
    )
    np.testing.assert_allclose(
        fit_linear(moments, terms, "price").coefficients, min_norm_solution, atol=1e-6
    )


def test_collect_moments_raises_on_missing_values(spark, awkward):
    with pytest.raises(PySparkException, match="engine_size has a missing"):
        collect_moments(
            load_modelling_listings(spark, awkward),
            NUMERIC_FEATURES.plus("engine_size"),
        )


@settings(max_examples=400, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    n_rows=st.integers(3, 60),
    setting=st.builds(
        LinearSetting,
        st.sampled_from([0.0, 0.01, 0.5, 30.0, 1e5]),
        st.sampled_from([0.0, 0.5, 1.0]),
        st.booleans(),
    ),
)
def test_fit_converges_with_constant_and_collinear_features(seed, n_rows, setting):
    rng = np.random.default_rng(seed)
    level = rng.integers(0, 3, n_rows)
    pdf = pd.DataFrame(
        {
            "year": rng.integers(2015, 2025, n_rows),
            "miles": rng.integers(0, 10**5, n_rows),
        }
    )
    pdf = pdf.assign(
        twice=2 * pdf.miles, constant=7, a=level == 0, b=level == 1, c=level == 2
    ).astype(float)
    price = (
        40 * pdf.year - pdf.miles / 500 + 90 * pdf.a + rng.normal(-80000, 50, n_rows)
    )
    model = fit_linear(
        compute_moments(pdf.assign(price=price)), list(map(Term, pdf)), "price", setting
    )
    assert not model.unique
    assert_optimality_conditions(
        pdf, price, model.intercept, model.coefficients, setting
    )


def test_cross_validation_scores_match_spark_ml(spark, small):
    listings_df = load_modelling_listings(spark, small)
    grid = [
        LinearSetting(penalty, l1_ratio)
        for penalty in (0.5, 2000.0)
        for l1_ratio in (0.5, 1.0)
    ]
    tuned = tune_linear(listings_df, NUMERIC_FEATURES, "price", grid, SPLIT)

    regression = LinearRegression(labelCol="price", tol=1e-12, maxIter=1000)
    validator = CrossValidator(
        estimator=regression,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(regression.regParam, [0.5, 2000.0])
        .addGrid(regression.elasticNetParam, [0.5, 1.0])
        .build(),
        evaluator=RegressionEvaluator(labelCol="price"),
        numFolds=5,
        foldCol="fold",
        parallelism=4,
    )
    train_df = listings_df.where(SPLIT.is_training()).withColumn("fold", SPLIT.fold())
    expected = validator.fit(
        VectorAssembler(inputCols=["year", "mileage"], outputCol="features").transform(
            train_df
        )
    )
    assert list(tuned.search.rmse.values()) == pytest.approx(
        expected.avgMetrics, rel=1e-6
    )
    assert tuned.model.coefficients == pytest.approx(
        tuple(expected.bestModel.coefficients), rel=1e-5
    )


@pytest.mark.parametrize("source", ["small", "awkward"], indirect=True)
def test_regularisation_path_satisfies_optimality_conditions(spark, source):
    columns = ["year", "mileage", "engine_size"]
    listings = pd.read_parquet(f"{source}/listings.parquet")[
        [*columns, "price"]
    ].astype(float)
    listings = listings[np.isfinite(listings).all(axis=1)]
    path = explanations.elastic_net_path(spark, source).collect()
    assert len(path) == 18
    assert path[-1].coef_engine_size == 0
    for penalty, l1_ratio, intercept, *coefficients, rmse in path:
        assert_optimality_conditions(
            listings[columns],
            listings.price,
            intercept,
            coefficients,
            LinearSetting(penalty, l1_ratio),
        )
        assert rmse == pytest.approx(
            brute_force.rmse(
                listings[columns] @ coefficients + intercept, listings.price
            )
        )


def test_constant_price_gives_intercept_only_path(spark, tmp_path):
    listings = [
        listing | {"price": 9999} for listing in samples.edge_case_tables()["listings"]
    ]
    path_df = explanations.elastic_net_path(
        spark, samples.write_tables(tmp_path, listings=listings)
    )
    assert {row[2:] for row in path_df.collect()} == {(9999, 0, 0, 0, 0)}


@pytest.mark.parametrize("source", ["medium", "dealership"], indirect=True)
def test_linear_cv_rmse_is_close_to_least_squares(spark, source):
    listings = brute_force.modelled(source)
    expected = brute_force.five_fold_rmse(
        listings, brute_force.build_design_matrix(listings)
    )
    result = searches.linear_cv_results(spark, source).toPandas()
    assert len(result.drop_duplicates(["penalty", "l1_share", "fit_intercept"])) == 18
    assert list(result.cv_rmse[result.best]) == [result.cv_rmse.min()]
    np.testing.assert_allclose(
        result.cv_rmse[result.fit_intercept], expected, rtol=1e-4
    )
    assert (result.cv_rmse[~result.fit_intercept] > expected).all()


@pytest.mark.parametrize("source", ["medium", "dealership"], indirect=True)
def test_holdout_grid_search_evaluates_on_test_set(spark, source):
    listings = brute_force.filled(source).dropna(subset="price")
    X = listings[brute_force.NUMERIC]
    test_mask = ~listings.training
    no_intercept_coefs = np.linalg.lstsq(
        X[listings.training], listings.price[listings.training]
    )[0]
    result = searches.holdout_grid_search(spark, source).toPandas()
    expected = result.fit_intercept.map(
        {
            True: brute_force.holdout_rmse(listings, X),
            False: brute_force.rmse(
                X[test_mask] @ no_intercept_coefs, listings.price[test_mask]
            ),
        }
    )
    np.testing.assert_allclose(result.holdout_rmse, expected, rtol=1e-4)
    assert list(result.holdout_rmse[result.best]) == [result.holdout_rmse.min()]


def test_fit_per_group_supports_any_number_of_features(spark):
    df = spark.range(600).selectExpr(
        "id",
        "id % 3 AS shop",
        "id % 7 AS a",
        "sqrt(id) AS b",
        "IF(shop = 2, a + b, id % 11) AS c",
    )
    df = df.withColumn("y", expr("5 + shop * a - 2 * b + 3 * c + IF(id < 450, 0, 4)"))
    fits = {
        row.shop: row[1:]
        for row in fit_per_group(
            df, "shop", ["a", "b", "c"], "y", col("id") < 450
        ).collect()
    }
    assert fits[0] == pytest.approx((150, 50, 5, 0, -2, 3, 4), abs=1e-9)
    assert fits[1] == pytest.approx((150, 50, 5, 1, -2, 3, 4), abs=1e-9)
    assert fits[2] == (150, 50, None, None, None, None, None)


@pytest.mark.parametrize("source", ["medium", "dealership"], indirect=True)
def test_learning_curve_fits_nested_training_subsets(spark, source):
    listings = brute_force.modelled(source)
    X = brute_force.build_design_matrix(listings)
    test_mask = ~listings.training
    hash_buckets = np.array(
        [brute_force.hashed("fold:", key) % 1024 for key in listings.index]
    )
    curve = validation.learning_curve(spark, source).collect()
    assert [point.training_share for point in curve] == [
        2**power / 1024 for power in range(11)
    ]
    for point in curve:
        train_mask = listings.training & (hash_buckets < 1024 * point.training_share)
        prediction = brute_force.predict_least_squares(X, listings.price, train_mask)
        assert point.n_train == train_mask.sum()
        assert point.train_rmse == pytest.approx(
            brute_force.rmse(prediction[train_mask], listings.price[train_mask])
        )
    assert curve[-1].test_rmse == pytest.approx(
        brute_force.rmse(prediction[test_mask], listings.price[test_mask])
    )
    assert curve[-1].test_rmse < curve[0].test_rmse


def test_perfect_fit_has_zero_rmse(spark):
    df = spark.range(40).selectExpr(
        "id", "0 AS shop", "2010 + id % 13 AS year", "id * id * 37 AS miles"
    )
    df = df.withColumn("price", expr("1301 * year - 3 * miles - 2500000"))
    features = Features(("year", "miles"))
    moments = collect_moments(df, features.plus("price"))
    assert (
        fit_linear(moments.pooled(), moments.predictors(features), "price").rmse(
            moments.pooled()
        )
        < 1e-8
    )
    assert (
        fit_per_group(df, "shop", features.numeric, "price", col("id") < 30)
        .first()
        .test_rmse
        < 1e-8
    )
