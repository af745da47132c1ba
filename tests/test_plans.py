"""Tests for the query plan properties that job performance depends on at scale."""

import re

import pytest
from pyspark.sql.functions import udf

from forecourt.plans import (
    cleansing,
    exploration,
    features,
    inspection,
    per_model,
    price_models,
    searches,
    validation,
)
from forecourt.plans.adverts import FOREST_GRID, TREE
from forecourt.plans.components import pca_explained_variance
from forecourt.sources.catalog import Table
from tests.support import assert_tables_equal, simulate_executor_loss, get_physical_plan


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (inspection.profile_listings, 1),
        (per_model.per_model_regression, 1),
        (exploration.explore_listings, 2),
        (exploration.price_correlations, 2),
        (pca_explained_variance, 2),
        (searches.linear_cv_results, 2),
        (searches.forest_cv_results, 3),
        (price_models.pca_comparison, 2),
        (price_models.pca_price_model, 3),
        (exploration.sort_listings, 4),
        (price_models.model_leaderboard, 5),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_job_scans_table_expected_number_of_times(
    spark, small, job, passes, monkeypatch
):
    n_rows = spark.read.parquet(f"{small}/listings.parquet").count()
    original_read = Table.read
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(_):
        rows_read.add(1)
        return True

    # A nondeterministic UDF blocks predicate pushdown, so it sees every scanned row.
    count_udf = udf(count_row, "boolean").asNondeterministic()
    monkeypatch.setattr(
        Table,
        "read",
        lambda *args: original_read(*args).filter(count_udf("listing_id")),
    )
    # The scan count depends on the model type, not its depth, so shallow trees are enough.
    forest_grid = [
        params._replace(max_depth=2) for params in FOREST_GRID if params.max_bins < 30
    ]
    monkeypatch.setattr(searches, "FOREST_GRID", forest_grid)
    monkeypatch.setitem(price_models.FAMILIES, "forest", forest_grid)
    monkeypatch.setitem(price_models.FAMILIES, "tree", [TREE._replace(max_depth=2)])
    job(spark, small).collect()
    assert rows_read.value == passes * n_rows


@pytest.mark.parametrize(
    "job",
    [
        cleansing.clean_listings,
        cleansing.drop_missing,
        inspection.missing_flags,
        features.standard_scale,
        features.train_test_split,
        features.vector_index,
        validation.out_of_fold_predictions,
    ],
    ids=lambda job: job.__name__,
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small, job):
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(job(spark, small)))


def test_imputed_year_filter_is_pushed_down_to_scan(spark, small):
    plan = get_physical_plan(exploration.filter_recent_listings(spark, small))
    assert "GreaterThanOrEqual(year,2012)" in plan
    assert (
        "ReadSchema: struct<listing_id:bigint,year:int,price:int,fuel_type:string>"
        in plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(per_model.per_model_top_priced(spark, small)),
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        inspection.top_priced_listings(spark, small)
    )


def test_sketch_scan_is_not_coalesced(spark, small):
    assert "Coalesce" not in get_physical_plan(
        per_model.per_model_profile(spark, small)
    )


def test_global_sort_avoids_single_partition(spark, small):
    assert "SinglePartition" not in get_physical_plan(
        exploration.sort_listings(spark, small)
    )


@pytest.mark.parametrize(
    "job",
    [
        exploration.sort_listings,
        features.wide_features,
        per_model.per_model_mean_fill,
        price_models.forest_calibration,
    ],
    ids=lambda job: job.__name__,
)
def test_results_survive_executor_loss(spark, small, job):
    result = job(spark, small)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_tables_equal(result.toArrow(), expected)
