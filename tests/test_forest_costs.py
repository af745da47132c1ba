"""What the forest jobs store, and which of their fits wait for others. The adverts are made up for the tests."""

from contextlib import contextmanager
from threading import Barrier

import pytest

from forecourt.ml.trees import learner as learner_module
from forecourt.ml.trees.learner import TreeLearner
from forecourt.ml.trees.setting import TreeSetting
from forecourt.plans import explanations, feed, price_models, retraining, searches
from forecourt.plans.adverts import NARROW_FEATURES, SPLIT, load_modelling_listings
from forecourt.reporting import capture_reports
from tests import samples
from tests.support import simulate_executor_loss

FOREST = TreeSetting("forest", max_depth=2, max_bins=4, num_trees=2)
TREE = TreeSetting("tree", max_depth=2, max_bins=4)

MODEL_COMPARISON_JOBS = [price_models.model_error_report, price_models.winning_models]
FOREST_JOBS = [
    searches.forest_cv_results,
    price_models.forest_price_model,
    feed.score_new_listings,
    explanations.forest_feature_importance,
    retraining.retrain_price_model,
    explanations.depreciation_curves,
    price_models.forest_calibration,
]


@pytest.fixture(scope="module")
def few_adverts(tmp_path_factory):
    alike = {"mileage": 10_000, "fuel_type": "Diesel", "transmission": "Manual"}
    listings = [
        {"listing_id": key, "year": 2010 + key % 12, "price": 9000 + key % 5, **alike}
        for key in range(300)
    ]
    return samples.write_tables(
        tmp_path_factory.mktemp("few_adverts"), listings=listings
    )


@pytest.mark.parametrize("job", FOREST_JOBS, ids=lambda job: job.__name__)
def test_forests_alone_need_no_copy_of_the_binned_rows(
    spark, few_adverts, job, monkeypatch
):
    copy, copied = learner_module.temporary_copy, []
    monkeypatch.setattr(
        learner_module,
        "temporary_copy",
        lambda rows: copied.append(rows.columns) or copy(rows),
    )
    for module in (price_models, searches):
        monkeypatch.setattr(module, "FOREST_GRID", [FOREST])
    job(spark, few_adverts).collect()
    assert not copied


def test_cells_and_forests_are_the_same_with_and_without_the_copy(spark, few_adverts):
    adverts = load_modelling_listings(spark, few_adverts)
    alone, plain, mixed = (
        TreeLearner(adverts, NARROW_FEATURES, "price", settings, SPLIT)
        for settings in ([FOREST], [TREE], [FOREST, TREE._replace(max_bins=12)])
    )
    assert alone.finest == plain.finest != mixed.finest
    assert sorted(alone.cells.collect()) == sorted(plain.cells.collect())
    assert sorted(alone.fit(FOREST).nodes.collect()) == sorted(
        mixed.fit(FOREST).nodes.collect()
    )


def test_a_small_heap_does_not_hold_the_folds_of_a_forest_back(
    spark, few_adverts, monkeypatch
):
    score = TreeLearner.score
    all_folds = Barrier(SPLIT.n_folds, timeout=10)

    def together(learner, family, fold):
        all_folds.wait()
        return score(learner, family, fold)

    monkeypatch.setattr(TreeLearner, "score", together)
    monkeypatch.setattr(
        learner_module, "heap_bytes", lambda spark: learner_module.HEAP_PER_FIT
    )
    monkeypatch.setattr(price_models, "FOREST_GRID", [FOREST])
    assert not price_models.forest_price_model(spark, few_adverts).isEmpty()


def test_a_small_heap_holds_one_single_tree_at_a_time(spark, few_adverts, monkeypatch):
    grow = learner_module.grown_nodes
    held = []
    n_held = []

    @contextmanager
    def counted(*arguments):
        held.append(arguments)
        n_held.append(len(held))
        with grow(*arguments) as nodes:
            yield nodes
        held.pop()

    monkeypatch.setattr(learner_module, "grown_nodes", counted)
    monkeypatch.setattr(
        learner_module, "heap_bytes", lambda spark: learner_module.HEAP_PER_FIT
    )
    TreeLearner(
        load_modelling_listings(spark, few_adverts),
        NARROW_FEATURES,
        "price",
        [TREE],
        SPLIT,
    ).score_folds([TREE], [0, 1])
    assert n_held == [1, 1]


@pytest.mark.parametrize("job", MODEL_COMPARISON_JOBS, ids=lambda job: job.__name__)
def test_a_study_tunes_its_tree_and_its_forest_side_by_side(
    spark, few_adverts, job, monkeypatch
):
    tune = TreeLearner.tune
    both = Barrier(2, timeout=10)

    def together(learner, grid):
        both.wait()
        return tune(learner, grid)

    monkeypatch.setattr(TreeLearner, "tune", together)
    monkeypatch.setattr(price_models, "FAMILIES", {"forest": [FOREST], "tree": [TREE]})
    with capture_reports() as reports:
        assert sorted(row.family for row in job(spark, few_adverts).collect()) == [
            "forest",
            "tree",
        ]
    assert [
        reports[f"{family} cross-validation"][0]["kind"]
        for family in ("forest", "tree")
    ] == ["forest", "tree"]


def test_retraining_keeps_no_rows_but_those_of_its_result(
    spark, few_adverts, tmp_path, monkeypatch
):
    checkpoint, sizes = retraining.checkpoint, []

    def measured(table):
        sizes.append((stored := checkpoint(table)).count())
        return stored

    monkeypatch.setattr(retraining, "checkpoint", measured)
    result = retraining.retrain_price_model(spark, few_adverts, str(tmp_path))
    simulate_executor_loss(spark)
    assert sizes == [len(result.collect())]
