import pytest
from pyspark.errors import PySparkException
from pyspark.ml.regression import DecisionTreeRegressor

from forecourt.plans.features import publish_training_tables
from forecourt.sources.catalog import publish_tables
from tests import brute_force


def test_training_tables_remain_mllib_compatible_after_feature_vector_grows(
    spark, uniform, awkward
):
    for source in (uniform, awkward):
        listings_pdf = brute_force.modelled(source)
        publish_training_tables(spark, source, "fit_on", "judge_on")
        model = DecisionTreeRegressor(labelCol="price", maxDepth=1).fit(
            spark.table("fit_on")
        )
        assert (
            model.numFeatures == brute_force.build_design_matrix(listings_pdf).shape[1]
        )
        assert spark.table("fit_on").count() == listings_pdf.training.sum()
        assert (
            len(model.transform(spark.table("judge_on")).collect())
            == (~listings_pdf.training).sum()
        )


def test_publish_tables_replaces_neither_table_if_one_write_fails(spark):
    publish_tables({"pair_first": spark.range(1), "pair_second": spark.range(2)})
    failing_df = spark.range(4).filter("assert_true(id < 0) IS NULL")
    with pytest.raises(PySparkException):
        publish_tables({"pair_first": spark.range(3), "pair_second": failing_df})
    assert [spark.table(name).count() for name in ("pair_first", "pair_second")] == [
        1,
        2,
    ]
