"""Tests for retraining on updated listings, using synthetic listings and feed messages."""

from datetime import timedelta

import pytest

from forecourt.plans.retraining import (
    PricerVersions,
    retrain_price_model,
    upsert_listings,
)
from forecourt.reporting import capture_reports
from forecourt.sources.tables import LISTING_FEED, LISTINGS
from forecourt.streaming.upsert_sql import CURRENT_LISTINGS
from tests import brute_force, samples
from tests.support import assert_matches_sql

KEYS = range(400)
TEST_KEYS = [key for key in KEYS if brute_force.hashed("12345:", key) % 100 >= 75]
TRAINING_KEYS = [key for key in KEYS if key not in TEST_KEYS]


def listing(key, surcharge=0, **changes):
    age = key % 3
    fields = {
        "listing_id": key,
        "year": 2024 - age,
        "mileage": 20_000 * age,
        "price": 30_000 - 6000 * age + surcharge,
    }
    return {"fuel_type": "Diesel", "transmission": "Manual", **fields, **changes}


def make_message(msg_id, key, day=0, **changes):
    timestamp = samples.START + timedelta(days=day)
    return {
        "message_id": msg_id,
        "sent_at": timestamp,
        "received_at": timestamp,
        **listing(key, **changes),
    }


def retrain(spark, base_dir, messages):
    source = samples.write_tables(
        base_dir, listings=list(map(listing, KEYS)), listing_feed=messages
    )
    with capture_reports() as reports:
        result = (
            retrain_price_model(spark, source, str(base_dir / "models"))
            .toPandas()
            .set_index("listing_id")
        )
    return (
        result.sort_index(),
        reports,
        PricerVersions.open(spark, str(base_dir / "models")),
    )


def test_upsert_applies_latest_message_per_listing(spark, awkward):
    updated_df = upsert_listings(
        LISTINGS.read(spark, awkward), LISTING_FEED.read(spark, awkward)
    )
    assert_matches_sql(
        updated_df, awkward, f"SELECT * EXCLUDE message_id FROM ({CURRENT_LISTINGS})"
    )


def test_new_model_is_promoted_after_global_price_increase(spark, tmp_path):
    electric_key, unseen_level_key, null_price_key, *evaluated_keys = TEST_KEYS
    messages = [make_message(key, key, surcharge=5000) for key in KEYS] + [
        make_message(
            1000, TRAINING_KEYS[0], day=1, fuel_type="Electric", mileage=900_000
        ),
        make_message(1001, electric_key, day=1, fuel_type="Electric"),
        make_message(1002, unseen_level_key, day=1, transmission="Automatic"),
        make_message(1003, null_price_key, day=1, price=None),
    ]
    result, reports, registry = retrain(spark, tmp_path, messages)
    assert list(result.index) == evaluated_keys
    assert result.promoted.all()
    errors = {
        f"{version}_rmse": brute_force.rmse(
            result[f"{version}_prediction"], result.price
        )
        for version in ("old", "new")
    }
    assert reports["test errors by version"] == pytest.approx(
        {"n_test": len(evaluated_keys), **errors}
    )

    versions = reports["stored versions"]
    assert registry.current() == versions["new"] != versions["old"]
    old_model = registry.load(versions["old"])
    new_model = registry.load(versions["new"])
    assert (
        old_model.fill.values
        == new_model.fill.values
        == {"year": 2023, "mileage": 19_950}
    )
    assert [
        len(model.forest.grid.levels["fuel_type"]) for model in (old_model, new_model)
    ] == [1, 2]

    registry.make_current(versions["old"])
    with pytest.raises(FileNotFoundError):
        registry.make_current("never-stored")
    assert registry.current() == versions["old"]


@pytest.mark.parametrize("mispriced", [TRAINING_KEYS, []], ids=["worse", "tied"])
def test_new_model_is_not_promoted_without_improvement(spark, tmp_path, mispriced):
    result, reports, registry = retrain(
        spark, tmp_path, [make_message(key, key, surcharge=5000) for key in mispriced]
    )
    assert list(result.index) == TEST_KEYS
    assert not result.promoted.any()
    assert result.old_prediction.equals(result.new_prediction) == (not mispriced)
    assert registry.current() == reports["stored versions"]["old"]


def test_old_version_is_current_on_empty_input(spark, empty, tmp_path):
    assert PricerVersions.open(spark, str(tmp_path)).current() is None
    with capture_reports() as reports:
        assert retrain_price_model(spark, empty, str(tmp_path)).isEmpty()
    assert reports["stored versions"]["current"] == reports["stored versions"]["old"]
