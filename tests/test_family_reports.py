"""Test the jobs that return one row per model family, using parameter grids small enough to verify."""

import pytest

from forecourt.ml.linear import LinearSetting
from forecourt.ml.trees.setting import TreeSetting
from forecourt.plans import price_models
from forecourt.reporting import capture_reports
from tests import brute_force

FAMILIES = {
    "linear": [LinearSetting(0.01, 0.5, False), LinearSetting(0.01, 0.5, True)],
    "forest": [
        TreeSetting("forest", max_depth=depth, max_bins=8, num_trees=3)
        for depth in (0, 3)
    ],
    "tree": [TreeSetting("tree", max_depth=depth, max_bins=16) for depth in (0, 3)],
}


@pytest.fixture(autouse=True)
def small_grids(monkeypatch):
    monkeypatch.setattr(price_models, "FAMILIES", FAMILIES)


def test_best_params_selects_lowest_rmse_and_nulls_inapplicable_params(
    spark, dealership
):
    with capture_reports() as reports:
        forest, linear, tree = best_rows = sorted(
            price_models.best_params(spark, dealership).collect()
        )
    assert forest[:7] == ("forest", None, None, None, 3, 3, 8)
    assert tree[:7] == ("tree", None, None, None, None, 3, 16)
    assert linear[1:3] + linear[4:7] == (0.01, 0.5, None, None, None)
    for best in best_rows:
        scores = [
            record["rmse"] for record in reports[f"{best.family} cross-validation"]
        ]
        assert (len(scores), min(scores)) == (len(FAMILIES[best.family]), best.cv_rmse)


def test_percent_errors_exclude_zero_prices(spark, dealership):
    adverts = brute_force.modelled(dealership)
    prediction = brute_force.predict_least_squares(
        brute_force.build_design_matrix(adverts), adverts.price, adverts.training
    )
    eval_mask = ~adverts.training & (adverts.price != 0)
    assert eval_mask.sum() < (~adverts.training).sum()
    errors = (
        price_models.model_error_report(spark, dealership)
        .toPandas()
        .set_index("family")
    )
    assert errors.n_used.to_dict() == dict.fromkeys(FAMILIES, eval_mask.sum())
    assert (
        (errors.min_abs_pct < errors.mean_abs_pct)
        & (errors.mean_abs_pct < errors.max_abs_pct)
    ).all()
    expected = (100 * (prediction - adverts.price) / adverts.price)[eval_mask].abs()
    assert errors.mean_abs_pct["linear"] == pytest.approx(expected.mean(), rel=0.01)


def test_empty_input_returns_null_metrics_for_every_family(spark, empty):
    errors = price_models.model_error_report(spark, empty).collect()
    assert sorted(errors) == [
        (family, 0, None, None, None) for family in sorted(FAMILIES)
    ]
    assert dict(
        price_models.best_params(spark, empty).select("family", "cv_rmse").collect()
    ) == dict.fromkeys(FAMILIES)
