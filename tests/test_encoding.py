"""Test the encoders against their Spark ML equivalents, which only handle low-cardinality columns."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.sql.functions import array, col

from forecourt.functions.splitting import Split
from forecourt.operators.encoding import (
    CategoryNumbers,
    LevelIndex,
    Scaler,
    feature_slots,
    with_feature_vector,
)
from forecourt.plans import features
from forecourt.plans.adverts import WIDE_FEATURES, load_encodable_listings


@pytest.fixture(scope="module")
def adverts(spark, small):
    return load_encodable_listings(spark, small)


def test_vectors_and_slots_match_spark_ml_pipeline(adverts):
    categorical_cols = list(WIDE_FEATURES.categorical)
    index_cols = [f"{name}_i" for name in categorical_cols]
    vector_cols = [f"{name}_v" for name in categorical_cols]
    stages = [
        StringIndexer(inputCols=categorical_cols, outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(
            inputCols=[*WIDE_FEATURES.numeric, *vector_cols], outputCol="features"
        ),
    ]
    expected = dict(
        Pipeline(stages=stages)
        .fit(adverts)
        .transform(adverts)
        .select("listing_id", "features")
        .collect()
    )

    index = LevelIndex.fit(adverts, categorical_cols)
    actual_df = with_feature_vector(adverts, WIDE_FEATURES.numeric, index)
    assert dict(actual_df.select("listing_id", "features").collect()) == expected
    assert set(
        feature_slots(adverts, "listing_id", WIDE_FEATURES.numeric, index).collect()
    ) == {
        (key, slot, value, vector.size)
        for key, vector in expected.items()
        for slot, value in zip(vector.indices, vector.values, strict=True)
    }


def test_feature_vectors_match_narrow_features(spark, awkward):
    vectors = {
        row.listing_id: row.features
        for row in features.feature_vectors(spark, awkward).collect()
    }
    slots = features.narrow_features(spark, awkward).collect()
    assert all(vectors[row.listing_id][row.slot] == row.slot_value for row in slots)
    assert sum(vector.numNonzeros() for vector in vectors.values()) == len(slots)


def test_encoding_handles_unseen_levels_and_constant_columns(spark):
    train_df = spark.createDataFrame(
        [("a", "x", 1.5), ("b", "x", 2.5), ("b", "x", 3.5)], ["letter", "only", "n"]
    )
    test_df = spark.createDataFrame(
        [("b", "x", 4.5), ("c", "x", 5.5), (None, "x", 6.5)], train_df.schema
    )
    index = LevelIndex.fit(train_df, ["letter", "only"])
    assert [
        list(row.features)
        for row in with_feature_vector(test_df, ["n"], index).collect()
    ] == [[4.5, 1]]
    encoded_df = index.encode(test_df, keep_unknown=True).select(
        "letter", "letter_index"
    )
    assert dict(encoded_df.collect()) == {"b": 0, "c": None, None: None}


def test_scaling_and_category_indexing_match_spark_ml(adverts):
    df = adverts.select("mileage", (col("year") % 5 - 2).alias("few"))
    assembled_df = VectorAssembler(inputCols=df.columns, outputCol="raw").transform(df)
    stages = [
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
        VectorIndexer(inputCol="raw", outputCol="numbered", maxCategories=5),
    ]
    scaler = Scaler.fit(df, df.columns)
    indexer = CategoryNumbers.fit(df, df.columns, max_categories=5)
    comparison_df = (
        Pipeline(stages=stages)
        .fit(assembled_df)
        .transform(assembled_df)
        .withColumns(
            {
                "own_scaled": array(
                    *(scaler.scaled(name, centre=True) for name in df.columns)
                ),
                "own_numbered": array(*map(indexer.numbered, df.columns)),
            }
        )
    )
    for row in comparison_df.collect():
        np.testing.assert_allclose(row.own_scaled, row.scaled.toArray())
        assert row.own_numbered == list(row.numbered)
    assert indexer.categories == {"few": [0, -2, -1, 1, 2]}
    assert CategoryNumbers.fit(df, df.columns, max_categories=4).categories == {}


def test_hash_split_uses_row_values_when_table_has_no_key(spark):
    df = spark.range(8000).selectExpr("id % 4000 AS a", "NULL AS b")
    split_df = df.withColumn(
        "training", Split(("a", "b"), training_percent=60).is_training()
    ).distinct()
    assert split_df.count() == 4000
    assert split_df.filter("training").count() == pytest.approx(2400, abs=120)
