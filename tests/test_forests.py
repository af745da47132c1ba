"""A forest samples real rows, but is grown on their totals by cell. The adverts here are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from forecourt.ml.features import Features
from forecourt.ml.trees import forest as forest_module
from forecourt.ml.trees import learner as learner_module
from forecourt.ml.trees.bootstrap import draw_bootstrap_samples
from forecourt.ml.trees.learner import TreeLearner
from forecourt.ml.trees.model import LEAF
from forecourt.ml.trees.setting import TreeSetting
from forecourt.plans import explanations, feed, price_models, retraining, searches
from forecourt.plans.adverts import NARROW_FEATURES, SPLIT, load_modelling_listings
from tests import samples

FOREST = TreeSetting("forest", max_depth=5, max_bins=8, num_trees=4)


@pytest.fixture(scope="module")
def learner(spark, dealership):
    return TreeLearner(
        load_modelling_listings(spark, dealership),
        NARROW_FEATURES,
        "price",
        [FOREST],
        SPLIT,
    )


@pytest.fixture(scope="module")
def two_cells(tmp_path_factory):
    alike = {"mileage": 10_000, "fuel_type": "Diesel", "transmission": "Manual"}
    listings = [
        {"listing_id": key, "year": 2020 + key % 2, "price": 9000 + key, **alike}
        for key in range(1000)
    ]
    return samples.write_tables(tmp_path_factory.mktemp("two_cells"), listings=listings)


@pytest.mark.parametrize(
    "job",
    [
        price_models.best_params,
        searches.forest_cv_results,
        price_models.forest_price_model,
        price_models.model_leaderboard,
        feed.score_new_listings,
        explanations.forest_feature_importance,
        retraining.retrain_price_model,
        explanations.depreciation_curves,
        price_models.model_error_report,
        price_models.winning_models,
        price_models.forest_calibration,
    ],
    ids=lambda job: job.__name__,
)
def test_forests_are_fitted_to_cells_and_not_to_rows(
    spark, two_cells, job, monkeypatch
):
    checkpoint, sizes = learner_module.checkpoint, []

    def measured(table):
        sizes.append((stored := checkpoint(table)).count())
        return stored

    monkeypatch.setattr(learner_module, "checkpoint", measured)
    monkeypatch.setattr(price_models, "FAMILIES", {"forest": [FOREST]})
    for module in (price_models, searches):
        monkeypatch.setattr(module, "FOREST_GRID", [FOREST])
    job(spark, two_cells).collect()
    assert 0 < max(sizes) <= 2 * (SPLIT.n_folds + 1)


def test_each_tree_draws_each_row_a_poisson_number_of_times(spark):
    runs = spark.range(40_000).selectExpr(
        "id", "double(id) AS _y", "0L AS before", "1L AS n"
    )
    drawn = draw_bootstrap_samples(runs, ["id"], 2, seed=1).toPandas()
    expected = [1 / math.e / math.factorial(times) for times in range(5)]
    for times, total in [(drawn.n_0, drawn.total_0), (drawn.n_1, drawn.total_1)]:
        np.testing.assert_allclose(
            np.bincount(times)[:5] / len(times), expected, atol=0.008
        )
        assert (total == times * drawn.id).all()
    assert abs(drawn.n_0.corr(drawn.n_1)) < 0.02


def test_every_node_describes_its_sample_and_cuts_its_feature_best(learner):
    model = learner.fit(FOREST)
    cells = learner._samples_of(FOREST, list(SPLIT.folds)).toPandas()
    reaching = {(tree, 0): sample for tree, sample in cells.groupby("tree")}

    def gain(rows, goes_right):
        sides = rows.groupby(goes_right)[["n", "total"]].sum()
        return (
            sides.n * (sides.total / sides.n - rows.total.sum() / rows.n.sum()) ** 2
        ).sum()

    for node in sorted(model.nodes.collect()):
        rows = reaching.pop((node.tree, node.id))
        assert (node.n_rows, node.value) == (
            rows.n.sum(),
            pytest.approx(rows.total.sum() / rows.n.sum()),
        )
        if node.axis != LEAF:
            own, is_ordered = (
                rows[model.grid.code_columns[node.axis]],
                node.axis < model.grid.axes.n_ordered,
            )
            goes_right = own > node.code if is_ordered else own == node.code
            options = [own > code for code in set(own)] if is_ordered else [goes_right]
            assert (
                gain(rows, goes_right)
                == pytest.approx(node.gain)
                == max(gain(rows, option) for option in options)
            )
            reaching |= {
                (node.tree, node.left): rows[~goes_right],
                (node.tree, node.right): rows[goes_right],
            }
    assert not reaching
    assert (
        model.readable_nodes().agg(F.max("node")).first()[0].bit_length()
        == FOREST.max_depth + 1
    )


def test_a_node_takes_the_best_of_half_the_features(spark):
    rows = spark.range(4000).selectExpr(
        "id % 2 AS a", "id div 2 % 2 AS b", "string(id div 4 % 2) AS c"
    )
    rows = rows.withColumn("y", expr("9 * a + 6 * int(c) + 3 * b"))
    stumps = TreeSetting("forest", 1, 2, 45)
    model = TreeLearner(rows, Features(("a", "b"), ("c",)), "y", [stumps]).fit(stumps)
    chosen = (
        model.readable_nodes()
        .where("node = 1")
        .toPandas()
        .feature.value_counts(normalize=True, dropna=False)
    )
    # Of the six pairs among three features and the constant, three have the strongest and two more the next.
    assert chosen.to_dict() == pytest.approx(
        {"a": 3 / 6, "c=0": 2 / 6, "b": 1 / 6}, abs=0.15
    )


def test_trees_are_the_same_when_no_task_is_given_many_cells(learner, monkeypatch):
    expected = sorted(learner.fit(FOREST).nodes.collect())
    monkeypatch.setattr(forest_module, "CELLS_PER_BRANCH", 12)
    assert sorted(learner.fit(FOREST).nodes.collect()) == expected


@pytest.mark.parametrize(
    "announced",
    [FOREST._replace(num_trees=3), TreeSetting("tree", 5, 8)],
    ids=["fewer", "none"],
)
def test_a_forest_without_a_sample_for_each_tree_is_refused(spark, announced):
    learner = TreeLearner(
        spark.range(9).selectExpr("id AS x", "id AS y"),
        Features(("x",)),
        "y",
        [announced],
    )
    with pytest.raises(ValueError, match="among the settings"):
        learner.fit(FOREST)
