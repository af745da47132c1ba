from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from forecourt.operators import profiling
from forecourt.plans import inspection, per_model
from forecourt.sources.tables import APPRAISALS


def assert_near_rank(value, sorted_values, quantile):
    min_rank = np.searchsorted(sorted_values, value) + 1
    max_rank = np.searchsorted(sorted_values, value, side="right")
    tolerance = 0.0001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def assert_profiles(profile_df, source_pdf):
    for row in profile_df.collect():
        values = source_pdf[row.column_name].dropna()
        if values.dtype == object:
            assert (row.min_text, row.max_text) == (
                min(values, default=None),
                max(values, default=None),
            )
            assert {
                row.mean,
                row.stddev,
                row.min_value,
                row.p25,
                row.p50,
                row.p75,
                row.max_value,
            } == {None}
        else:
            values = np.sort(values[np.isfinite(values)].astype(float))
            assert (row.min_text, row.max_text) == (None, None)
            if len(values):
                assert (row.min_value, row.max_value) == (values[0], values[-1])
                assert (row.mean, row.stddev) == pytest.approx(
                    (values.mean(), values.std(ddof=1)), rel=1e-9
                )
                for name, quantile in profiling.QUARTILES.items():
                    assert_near_rank(row[name], values, quantile)
            else:
                assert {
                    row.mean,
                    row.stddev,
                    row.min_value,
                    row.p25,
                    row.p50,
                    row.p75,
                    row.max_value,
                } == {None}
        assert row.n_values == len(values)
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.06, abs=1)


@pytest.mark.parametrize(
    "source", ["medium", "awkward", "uniform", "empty"], indirect=True
)
def test_listings_profile_matches_pandas(spark, source):
    result = inspection.profile_listings(spark, source)
    assert sorted(result.select("ordinal", "column_name", "data_type").collect()) == [
        (1, "model", "string"),
        (2, "year", "int"),
        (3, "price", "int"),
        (4, "transmission", "string"),
        (5, "mileage", "int"),
        (6, "fuel_type", "string"),
        (7, "engine_size", "float"),
    ]
    assert_profiles(result, pd.read_parquet(f"{source}/listings.parquet"))


def test_lineitem_summary_keeps_rank_accuracy_after_sketch_compaction(spark, data_dir):
    pdf = pd.read_parquet(data_dir / "sf0.1" / "lineitem.parquet")
    result = inspection.summary_stats(spark, str(data_dir / "sf0.1"))
    assert {row.column_name for row in result.collect()} == set(pdf) - {"l_shipdate"}
    assert_profiles(result, pdf)


def test_summary_excludes_timestamps_and_non_finite_values(spark, awkward):
    result = inspection.summary_stats(spark, awkward, table="appraisals")
    assert {row.column_name for row in result.collect()} == set(
        APPRAISALS.schema.names
    ) - {"appraised_at"}
    assert_profiles(result, pd.read_parquet(f"{awkward}/appraisals.parquet"))


def test_profile_merges_partitions_with_different_means(spark):
    df = spark.range(0, 5000, numPartitions=13).selectExpr(
        "1e12D + id AS offset", "0.1D AS constant"
    )
    assert_profiles(profiling.profile(df), df.toPandas())


def test_profile_counts_missing_values_for_any_column_type_and_name(spark):
    df = spark.createDataFrame(
        [
            (" nAn ", np.nan, Decimal("1.50")),
            ("", np.inf, None),
            (" ", 0.0, Decimal(2)),
            (None, None, None),
        ],
        "`a.b` string, `c d` double, `e``f` decimal(5, 2)",
    )
    actual = {
        row.column_name: (row.n_missing, row.n_values, row.stddev)
        for row in profiling.profile(df).collect()
    }
    assert actual == {
        "a.b": (3, 3, None),
        "c d": (2, 1, None),
        "e`f": (2, 2, pytest.approx(0.125**0.5)),
    }


@pytest.mark.parametrize("source", ["medium", "dealership"], indirect=True)
def test_approx_distinct_counts_are_within_tolerance(spark, source):
    pdf = pd.read_parquet(f"{source}/listings.parquet").drop(columns="listing_id")
    estimates = dict(inspection.approx_distinct_counts(spark, source).collect())
    assert estimates == pytest.approx(pdf.nunique().to_dict(), rel=0.06, abs=1)


@pytest.mark.parametrize(
    "source", ["medium", "awkward", "uniform", "empty"], indirect=True
)
def test_every_model_is_profiled(spark, source):
    pdf = pd.read_parquet(f"{source}/listings.parquet")
    result = per_model.per_model_profile(spark, source).collect()
    assert len(result) == pdf.model.nunique(dropna=False)
    for row in result:
        model_listings = pdf[
            pdf.model.isna() if row.model is None else pdf.model == row.model
        ]
        prices = np.sort(model_listings.price.dropna())
        assert (row.n_listings, row.n_priced) == (len(model_listings), len(prices))
        assert row.approx_mileages == pytest.approx(
            model_listings.mileage.nunique(), rel=0.06
        )
        if not len(prices):
            assert {row.mean_price, row.price_p25, row.price_p50, row.price_p75} == {
                None
            }
            continue
        assert row.mean_price == pytest.approx(prices.mean())
        for name, quantile in profiling.QUARTILES.items():
            assert_near_rank(row[f"price_{name}"], prices, quantile)


def test_skewness_is_shift_invariant_and_null_for_constant_column(spark):
    df = spark.range(0, 343, numPartitions=7).select(
        (-col("id") ** 2).alias("left_tailed"),
        (1e9 - col("id") ** 2).alias("shifted"),
        lit(2019.1).alias("flat"),
    )
    skewness = dict(profiling.describe(df, df.columns, ["skewness"]).collect())
    assert skewness["left_tailed"] < 0
    assert skewness["shifted"] == pytest.approx(skewness["left_tailed"])
    assert skewness["flat"] is None
