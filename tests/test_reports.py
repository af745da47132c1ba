import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, expr, lit

from forecourt.ml import logistic
from forecourt.operators.cleaning import MeanFill, require_complete
from forecourt.plans import cleansing, inspection
from forecourt.reporting import capture_reports, read_reports
from forecourt.sources.tables import ADVERT_SCHEMA, LISTINGS


def test_reports_are_persisted_by_default(spark, uniform):
    inspection.profile_listings(spark, uniform)
    latest = read_reports(spark).orderBy(desc("made_at")).first()
    assert (latest.title, json.loads(latest.figures)) == (
        "nullable columns",
        dict.fromkeys(ADVERT_SCHEMA.names, True),
    )
    assert read_reports(spark, "another-application").isEmpty()


def test_missing_values_are_recounted_after_imputation(spark, small, monkeypatch):
    original_apply = MeanFill.apply
    monkeypatch.setattr(
        MeanFill,
        "apply",
        lambda *args: original_apply(*args).withColumn("model", lit("")),
    )
    with capture_reports() as reports:
        n_rows = cleansing.clean_listings(spark, small).count()
    assert (
        reports["missing cells"]["before"]["model"]
        < reports["missing cells"]["after"]["model"]
        == n_rows
    )


def test_require_complete_raises_on_missing_values(spark, awkward):
    with pytest.raises(PySparkException, match="year has a missing cell"):
        require_complete(LISTINGS.read(spark, awkward), ["listing_id", "year"]).count()


@pytest.mark.parametrize(("limit", "converged"), [(50, True), (2, False)])
def test_logistic_fit_reports_convergence_status(spark, monkeypatch, limit, converged):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", limit)
    with capture_reports() as reports:
        logistic.fit_logistic(spark.range(40), ["id"], expr("id + id % 3 * 9 > 28"))
    assert reports["logistic fit"]["converged"] == converged
    assert reports["logistic fit"]["iterations"] <= limit
