"""Tests for the per-row processing cost of the price models on large tables, using synthetic listings."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, udf

from forecourt.functions.packing import pack_codes
from forecourt.functions.splitting import Split
from forecourt.ml.features import Features
from forecourt.ml.linear import LinearSetting
from forecourt.ml.trees import learner as learner_module
from forecourt.ml.trees.bootstrap import draw_bootstrap_samples
from forecourt.ml.trees.learner import TreeLearner
from forecourt.ml.trees.setting import TreeSetting
from forecourt.operators.cleaning import MeanFill
from forecourt.plans import explanations, price_models
from forecourt.plans.adverts import NARROW_FEATURES, load_modelling_listings
from forecourt.session import create_local_df
from forecourt.sources.catalog import Table
from tests import brute_force, samples
from tests.support import assert_tables_equal, simulate_executor_loss, get_physical_plan

FOREST = TreeSetting("forest", max_depth=3, max_bins=4, num_trees=2)
FAMILIES = {
    "linear": [LinearSetting(0.01, 0.5)],
    "forest": [FOREST],
    "tree": [TreeSetting("tree", 1, 6)],
}
N_ADVERTS = 300


@pytest.fixture(scope="module")
def few_adverts(tmp_path_factory):
    listings = [
        {
            "listing_id": key,
            "year": 2010 + key % 12,
            "mileage": key % 7 * 9000 or None,
            "fuel_type": "Diesel" if key % 5 else "Petrol",
            "transmission": "Manual",
            "price": 9000 + 800 * (key % 12) - key if key % 50 else None,
        }
        for key in range(N_ADVERTS)
    ]
    return samples.write_tables(
        tmp_path_factory.mktemp("few_adverts"), listings=listings
    )


def make_row_counter(spark):
    """Return an accumulator and a pass-through bigint UDF that increments it for each row."""
    counter = spark.sparkContext.accumulator(0)
    return (
        counter,
        udf(lambda value: counter.add(1) or value, "bigint").asNondeterministic(),
    )


@pytest.mark.parametrize(
    "job",
    [price_models.winning_models, price_models.forest_calibration],
    ids=lambda job: job.__name__,
)
def test_large_table_computes_train_test_split_once_with_same_result(
    spark, few_adverts, job, monkeypatch
):
    monkeypatch.setattr(price_models, "FAMILIES", FAMILIES)
    monkeypatch.setattr(price_models, "FOREST", FOREST)
    monkeypatch.setattr(price_models, "SPLIT", Split("listing_id", n_folds=2))
    expected = job(spark, few_adverts).toArrow()

    (rows_split, count_udf), is_training, fit = (
        make_row_counter(spark),
        Split.is_training,
        MeanFill.fit_and_count,
    )
    monkeypatch.setattr(
        Split,
        "is_training",
        lambda split: count_udf(is_training(split).cast("bigint")) == 1,
    )
    monkeypatch.setattr(MeanFill, "fit_and_count", lambda *args: (fit(*args)[0], 10**9))
    result = job(spark, few_adverts)
    simulate_executor_loss(spark)
    assert_tables_equal(result.toArrow(), expected)
    assert rows_split.value == len(brute_force.modelled(few_adverts))


def capture_shuffle_keys(spark, monkeypatch):
    """Return the partition keys of each forest learner shuffle whose keys include the label."""
    checkpoint, plans = learner_module.checkpoint, []
    monkeypatch.setattr(
        learner_module,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    train_df = spark.range(100).selectExpr(
        "id % 2 AS a", "id % 3 AS b", "string(id % 5) AS c", "id AS y"
    )
    TreeLearner(train_df, Features(("a", "b"), ("c",)), "y", [FOREST])
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", "".join(plans))
    return [keys.split(", ") for keys in shuffles if re.search(r"\b_y#", keys)]


def test_bootstrap_sampling_shuffles_rows_once(spark, monkeypatch):
    assert len(capture_shuffle_keys(spark, monkeypatch)) == 1


@pytest.mark.parametrize("longest_run", [1, 7, 1000])
def test_bootstrap_of_duplicate_rows_is_independent_of_run_length(
    spark, longest_run, monkeypatch
):
    monkeypatch.setattr(learner_module, "LONGEST_RUN", longest_run)
    df = spark.range(150).selectExpr(
        "int(sqrt(id)) % 2 AS x", "double(int(sqrt(id))) AS y"
    )
    learner = TreeLearner(df, Features(("x",)), "y", [FOREST])
    counts_df = df.groupBy("x", "y").count()
    runs_df = counts_df.selectExpr(
        "0 AS _fold", "x AS _code_0", "y AS _y", "count AS n", "0L AS before"
    )
    expected = draw_bootstrap_samples(
        runs_df, ["_fold", "_code_0"], FOREST.num_trees, learner.seed
    )
    assert sorted(learner._samples.select(expected.columns).collect()) == sorted(
        expected.collect()
    )
    cell_stats_df = df.groupBy("x").agg(count("*"), F.sum("y"), expr("sum(y * y)"))
    assert sorted(learner.cells.drop("_fold").collect()) == sorted(
        cell_stats_df.collect()
    )


def test_feature_codes_are_packed_into_single_shuffle_key(spark, monkeypatch):
    assert {len(keys) for keys in capture_shuffle_keys(spark, monkeypatch)} == {2}


def test_packed_codes_round_trip_across_multiple_words(spark):
    cardinalities = {"a": 1, "b": 2**30, "c": 2**31 - 1, "d": 8, "e": 7}
    records = list(
        product(*([None, 0, cardinality - 1] for cardinality in cardinalities.values()))
    )
    pack_exprs, unpack_exprs = pack_codes(cardinalities)
    packed_df = (
        create_local_df(spark, records, "a int, b int, c int, d int, e int")
        .withColumns(pack_exprs)
        .select(*pack_exprs)
    )
    assert len(pack_exprs) == 2
    assert (
        packed_df.withColumns(unpack_exprs).select(*cardinalities).collect() == records
    )


def test_depreciation_curves_add_no_scans_beyond_forest_training(
    spark, few_adverts, monkeypatch
):
    df = load_modelling_listings(spark, few_adverts)
    expected = (
        TreeLearner(df, NARROW_FEATURES, "price", [FOREST])
        .fit(FOREST)
        .partial_dependence(df)
        .toArrow()
    )

    (rows_read, count_udf), original_read = make_row_counter(spark), Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda *args: original_read(*args).filter(count_udf("listing_id") >= 0),
    )
    monkeypatch.setattr(explanations, "FOREST", FOREST)
    assert_tables_equal(
        explanations.depreciation_curves(spark, few_adverts).toArrow(), expected
    )
    assert rows_read.value == 3 * N_ADVERTS
