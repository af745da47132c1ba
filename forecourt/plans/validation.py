"""Validate modelling choices with least-squares fits: cleaning, features, leakage, rare fuel types and data size."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    ltrim,
    when,
    zeroifnull,
)

from forecourt.functions.columns import explode_metrics
from forecourt.functions.errors import error_metrics
from forecourt.functions.missing import is_finite
from forecourt.ml.linear import fit_linear
from forecourt.ml.moments import Moments, collect_moments
from forecourt.operators.cleaning import MeanFill
from forecourt.operators.evaluation import evaluate
from forecourt.plans.adverts import (
    CATEGORICAL_COLUMNS,
    IMPUTED_COLUMNS,
    KEY,
    LABEL,
    NARROW_FEATURES,
    NUMERIC_FEATURES,
    SPLIT,
    load_modelling_listings,
    filter_modelling_listings,
)
from forecourt.session import create_local_df
from forecourt.sources.tables import LISTINGS

FEATURE_SETS = {
    "numeric": NUMERIC_FEATURES,
    "narrow": NARROW_FEATURES,
    "with_engine": NARROW_FEATURES.plus("engine_size"),
}
HALVINGS = 10


def predict_test_adverts(listings: DataFrame) -> tuple[Moments, DataFrame]:
    """Return the training set's moments and the test set with a least-squares ``prediction`` column.

    The prediction is null for rows with a category level not seen in training.
    """
    moments = collect_moments(
        listings.filter(SPLIT.is_training()), NARROW_FEATURES.plus(LABEL)
    )
    train_moments = moments.pooled()
    model = fit_linear(train_moments, moments.predictors(NARROW_FEATURES), LABEL)
    prediction = when(train_moments.has_seen(CATEGORICAL_COLUMNS), model.prediction())
    return train_moments, listings.filter(~SPLIT.is_training()).withColumn(
        "prediction", prediction
    )


def error_by_fuel_type(spark: SparkSession, source: str) -> DataFrame:
    """Compute the linear model's test error per fuel type, to check its accuracy on rare fuel types.

    A positive ``bias`` is an overestimate. Test rows with a category level not seen in training are excluded.
    """
    train_moments, test_df = predict_test_adverts(
        load_modelling_listings(spark, source)
    )
    metric_names = ["n_rows", "bias", "mae", "rmse"]
    metrics_df = evaluate(
        test_df.filter(train_moments.has_seen(CATEGORICAL_COLUMNS)),
        LABEL,
        "prediction",
        metric_names,
        by=["fuel_type"],
    )
    fuel_counts_df = create_local_df(
        spark,
        train_moments.level_counts("fuel_type").items(),
        "fuel_type string, n_train bigint",
    )
    # Only fuel types seen in training were evaluated, so the broadcast is no larger than the model.
    return fuel_counts_df.join(broadcast(metrics_df), "fuel_type", "left").select(
        "fuel_type", "n_train", zeroifnull("n_rows").alias("n_test"), *metric_names[1:]
    )


def out_of_fold_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each listing's price with a model fit on the other four folds. Unseen category levels yield null."""
    listings = load_modelling_listings(spark, source).withColumn("fold", SPLIT.fold())
    moments_by_fold = collect_moments(
        listings, NARROW_FEATURES.plus(LABEL), by=col("fold")
    )
    predictions = []
    for fold in SPLIT.folds:
        train_moments = moments_by_fold.pooled(
            train_fold for train_fold in SPLIT.folds if train_fold != fold
        )
        model = fit_linear(
            train_moments, moments_by_fold.predictors(NARROW_FEATURES), LABEL
        )
        predictions.append(
            when(
                (col("fold") == fold) & train_moments.has_seen(CATEGORICAL_COLUMNS),
                model.prediction(),
            )
        )
    return listings.select(
        KEY, "fold", LABEL, coalesce(*predictions).alias("prediction")
    )


def split_first_evaluation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the linear model's test error with imputation values and category levels learned from training rows only.

    The other jobs learn these from all listings, which leaks a small amount of test data into the model.
    ``n_unseen`` counts the test rows that cannot be scored without that leakage.
    """
    listings = LISTINGS.read(spark, source)
    imputer = MeanFill.fit(listings.filter(SPLIT.is_training()), IMPUTED_COLUMNS)
    train_moments, test_df = predict_test_adverts(
        filter_modelling_listings(imputer.apply(listings))
    )
    return test_df.agg(
        *(
            lit(value).cast("int").alias(f"fill_{name}")
            for name, value in imputer.values.items()
        ),
        lit(train_moments.n).cast("bigint").alias("n_train"),
        count_if(col("prediction").isNull()).alias("n_unseen"),
        count("prediction").alias("n_test"),
        *error_metrics(LABEL, "prediction", ["rmse", "mae", "r2"]),
    )


def fill_versus_drop(spark: SparkSession, source: str) -> DataFrame:
    """Compare mean imputation with dropping incomplete rows, evaluating both on the same complete test rows."""
    labelled_df = LISTINGS.read(spark, source).filter(col(LABEL).isNotNull())
    flagged_df = labelled_df.withColumn(
        "complete", col("year").isNotNull() & col("mileage").isNotNull()
    )
    imputed_df = MeanFill.fit(
        labelled_df.filter(SPLIT.is_training()), IMPUTED_COLUMNS
    ).apply(flagged_df)
    split_name = when(SPLIT.is_training(), "train").otherwise("test")
    group_key = concat_ws(" ", when(~col("complete"), "filled"), split_name)
    moments = collect_moments(imputed_df, NUMERIC_FEATURES.plus(LABEL), by=group_key)
    records = []
    for strategy, train_moments in {
        "fill": moments.pooled(["train", "filled train"]),
        "drop": moments["train"],
    }.items():
        model = fit_linear(train_moments, moments.predictors(NUMERIC_FEATURES), LABEL)
        fit_results = (
            (*model.coefficients, model.rmse(moments["test"]))
            if model.unique
            else (None, None, None)
        )
        records.append((strategy, train_moments.n, moments["test"].n, *fit_results))
    return create_local_df(
        spark,
        records,
        "strategy string, n_train bigint, n_test bigint, coef_year double, coef_mileage double, test_rmse double",
    )


def learning_curve(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the linear model fit on 1/1024, 1/512, ... and all of the training rows, to see if more data would help.

    The samples are nested, so one pass computes the moments for all of them. Every test row is scored;
    a category level missing from a sample is treated as if its indicator were 0.
    """
    # Assign training rows to 1024 buckets and group by the bucket's bit length. Each extra bit doubles the sample.
    bucket = replace(SPLIT, n_folds=2**HALVINGS).training_fold()
    bit_length = length(ltrim(F.bin(bucket), lit("0")))
    moments = collect_moments(
        load_modelling_listings(spark, source),
        NARROW_FEATURES.plus(LABEL),
        by=bit_length,
    )
    records = []
    for max_bits in range(HALVINGS + 1):
        train_moments = moments.pooled(range(max_bits + 1))
        if train_moments.n:
            model = fit_linear(
                train_moments, moments.predictors(NARROW_FEATURES), LABEL
            )
            records.append(
                (
                    2.0 ** (max_bits - HALVINGS),
                    train_moments.n,
                    model.rmse(train_moments),
                    model.rmse(moments[None]),
                )
            )
    return create_local_df(
        spark,
        records,
        "training_share double, n_train bigint, train_rmse double, test_rmse double",
    )


def feature_set_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Measure the effect of adding fuel type and transmission, then engine size, to a linear model on year and mileage."""
    listings = load_modelling_listings(spark, source).filter(
        is_finite(col("engine_size"))
    )
    moments = collect_moments(
        listings.filter(SPLIT.is_training()), FEATURE_SETS["with_engine"].plus(LABEL)
    )
    train_moments = moments.pooled()
    test_df = listings.filter(
        ~SPLIT.is_training() & train_moments.has_seen(CATEGORICAL_COLUMNS)
    )
    metrics = {}
    for name, features in FEATURE_SETS.items():
        model = fit_linear(train_moments, moments.predictors(features), LABEL)
        test_df = model.predict(test_df, name)
        metrics[name] = {
            "n_train": lit(train_moments.n).cast("bigint"),
            "n_test": count("*"),
            "train_rmse": lit(model.rmse(train_moments)).cast("double"),
            "test_rmse": error_metrics(LABEL, name, ["rmse"])[0],
        }
    return test_df.select(explode_metrics(metrics, "feature_set"))
