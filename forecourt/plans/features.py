"""Feature engineering for listings: indexing, one-hot encoding, vector assembly and scaling."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from forecourt.functions.missing import has_levels, is_finite
from forecourt.ml.features import Features
from forecourt.operators.encoding import (
    CategoryNumbers,
    LevelIndex,
    Scaler,
    feature_slots,
    one_hot,
    with_feature_vector,
)
from forecourt.plans.adverts import (
    CATEGORICAL_COLUMNS,
    IMPUTED_COLUMNS,
    KEY,
    LABEL,
    NARROW_FEATURES,
    SPLIT,
    WIDE_FEATURES,
    load_encodable_listings,
    filled_listings,
    load_modelling_listings,
)
from forecourt.sources.catalog import publish_tables
from forecourt.sources.tables import LISTINGS


def string_index(spark: SparkSession, source: str) -> DataFrame:
    """Index the fuel type, transmission, year and mileage values by descending frequency."""
    indexer = LevelIndex.fit(
        load_encodable_listings(spark, source), WIDE_FEATURES.categorical
    )
    return indexer.table.withColumnRenamed("n_rows", "n_listings")


def one_hot_encode(spark: SparkSession, source: str) -> DataFrame:
    """One-hot encode fuel type and transmission. The least frequent level is encoded as all zeros."""
    listings = LISTINGS.read(spark, source).filter(has_levels(*CATEGORICAL_COLUMNS))
    return one_hot(listings, KEY, LevelIndex.fit(listings, CATEGORICAL_COLUMNS))


def narrow_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the non-zero slots of the price models' feature vector: year, mileage, fuel type and transmission."""
    return _feature_slots(load_encodable_listings(spark, source), NARROW_FEATURES)


def wide_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the non-zero slots of the wide feature vector, which also one-hot encodes year and mileage."""
    return _feature_slots(load_encodable_listings(spark, source), WIDE_FEATURES)


def feature_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return each listing's price and narrow feature vector, ready for any Spark ML estimator."""
    return _with_narrow_vector(load_encodable_listings(spark, source)).select(
        KEY, LABEL, "features"
    )


def publish_training_tables(
    spark: SparkSession,
    source: str,
    training_table: str = "training_adverts",
    test_table: str = "test_adverts",
) -> DataFrame:
    """Publish the training and test sets as two catalog tables that Spark ML estimators can use directly.

    The ``features`` column is a vector of year, mileage, fuel type and transmission. Both tables are encoded
    with the same index, so their vector slots match. Reruns overwrite the tables. The result is read back
    from the tables, with the vectors converted to arrays.
    """
    listings = _with_narrow_vector(load_modelling_listings(spark, source))
    source_columns = [*CATEGORICAL_COLUMNS, *IMPUTED_COLUMNS, LABEL]
    encoded_df = listings.select(KEY, *source_columns, "features")
    is_training = SPLIT.is_training()
    tables = publish_tables(
        {
            training_table: encoded_df.filter(is_training),
            test_table: encoded_df.filter(~is_training),
        }
    )
    feature_array = vector_to_array(col("features")).cast("array<double>")
    train_df, test_df = (
        tables[name].select(
            KEY,
            lit(subset).alias("subset"),
            *source_columns,
            feature_array.alias("features"),
        )
        for subset, name in [("train", training_table), ("test", test_table)]
    )
    return train_df.unionByName(test_df)


def standard_scale(spark: SparkSession, source: str) -> DataFrame:
    """Scale year and mileage to unit variance, uncentred and centred, so mileage doesn't dominate later steps."""
    listings = filled_listings(spark, source)
    scaler = Scaler.fit(listings, IMPUTED_COLUMNS)
    return listings.select(
        KEY,
        *(scaler.scaled(name).alias(f"{name}_scaled") for name in IMPUTED_COLUMNS),
        *(
            scaler.scaled(name, centre=True).alias(f"{name}_z")
            for name in IMPUTED_COLUMNS
        ),
    )


def vector_index(spark: SparkSession, source: str) -> DataFrame:
    """Encode each of year, mileage and engine size as category indexes if it has at most 20 distinct values."""
    columns = [*IMPUTED_COLUMNS, "engine_size"]
    listings = filled_listings(spark, source).filter(is_finite(col("engine_size")))
    indexer = CategoryNumbers.fit(listings, columns, max_categories=20)
    return listings.select(
        KEY,
        *(indexer.numbered(name).alias(f"{name}_out") for name in columns),
        lit(len(indexer.categories)).alias("n_categorical"),
    )


def train_test_split(spark: SparkSession, source: str) -> DataFrame:
    """Split listings 75/25 into training and test sets, and assign each training listing a fold."""
    folds_df = LISTINGS.read(spark, source).select(
        KEY, SPLIT.training_fold().alias("fold")
    )
    return folds_df.select(
        KEY,
        when(col("fold").isNull(), "test").otherwise("train").alias("subset"),
        "fold",
    )


def _with_narrow_vector(listings: DataFrame) -> DataFrame:
    return with_feature_vector(
        listings,
        NARROW_FEATURES.numeric,
        LevelIndex.fit(listings, NARROW_FEATURES.categorical),
    )


def _feature_slots(listings: DataFrame, features: Features) -> DataFrame:
    return feature_slots(
        listings, KEY, features.numeric, LevelIndex.fit(listings, features.categorical)
    )
