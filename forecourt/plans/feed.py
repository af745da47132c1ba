"""Apply models and statistics fitted on the catalog to new listings from the feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from forecourt.functions.missing import has_levels
from forecourt.ml.trees.learner import TreeLearner
from forecourt.ml.trees.model import TreeModel
from forecourt.operators.cleaning import MeanFill, deduplicate_by_key
from forecourt.operators.encoding import LevelIndex, find_unknown_levels
from forecourt.operators.profiling import compare_profiles
from forecourt.plans.adverts import (
    CATEGORICAL_COLUMNS,
    IMPUTED_COLUMNS,
    FOREST,
    KEY,
    LABEL,
    NARROW_FEATURES,
    WIDE_FEATURES,
    load_encodable_listings,
    filter_modelling_listings,
)
from forecourt.reporting import publish_report
from forecourt.sources.catalog import publish_table
from forecourt.sources.tables import ADVERT_NUMERIC_COLUMNS, LISTING_FEED, LISTINGS
from forecourt.storage import new_persistent_path, read_json, write_json


@dataclass(frozen=True)
class Pricer:
    """A random forest price model bundled with the imputer used during training."""

    fill: MeanFill
    forest: TreeModel

    @classmethod
    def fit(cls, listings: DataFrame, imputer: MeanFill | None = None) -> "Pricer":
        """Fit the category levels and random forest on all usable listings. Fit an imputer if none is given."""
        imputer = imputer or MeanFill.fit(listings, IMPUTED_COLUMNS)
        return cls(
            imputer,
            TreeLearner(
                filter_modelling_listings(imputer.apply(listings)),
                NARROW_FEATURES,
                LABEL,
                [FOREST],
            ).fit(FOREST),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Pricer":
        """Load a saved pricer from ``model_dir``."""
        forest = TreeModel.load(spark, model_dir)
        return cls(MeanFill(read_json(spark, f"{model_dir}/fill.json")), forest)

    def save(self, model_dir: str) -> None:
        """Save the imputation values and random forest to a new directory."""
        write_json(
            self.forest.nodes.sparkSession, f"{model_dir}/fill.json", self.fill.values
        )
        self.forest.save(model_dir)

    def price(self, listings: DataFrame) -> DataFrame:
        """Impute missing values and add ``prediction`` and ``scored``, which is false for rows with unseen levels."""
        return self.forest.predict(self.fill.apply(listings)).withColumn(
            "scored", col("prediction").isNotNull()
        )


def score_new_listings(
    spark: SparkSession,
    source: str,
    work_dir: str | None = None,
    table: str = "priced_messages",
) -> DataFrame:
    """Train a random forest on the catalog, save it under ``work_dir``, and score the feed with the saved model.

    The predictions, one per message, overwrite the catalog table ``table``.
    """
    model_dir = new_persistent_path(spark, "pricer", work_dir)
    Pricer.fit(LISTINGS.read(spark, source)).save(model_dir)
    publish_report("stored model", model_dir)
    messages = deduplicate_by_key(
        LISTING_FEED.read(spark, source), "message_id", *NARROW_FEATURES.columns
    )
    predictions = Pricer.load(spark, model_dir).price(messages)
    return publish_table(
        predictions.select("message_id", *IMPUTED_COLUMNS, "scored", "prediction"),
        table,
    )


def index_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode each message's fuel type and transmission with the catalog's indexes, then decode them to strings.

    Messages with a missing or unseen level are skipped.
    """
    indexer = LevelIndex.fit(
        LISTINGS.read(spark, source).filter(has_levels(*CATEGORICAL_COLUMNS)),
        CATEGORICAL_COLUMNS,
    )
    index_columns = [f"{name}_index" for name in CATEGORICAL_COLUMNS]
    return indexer.decode(
        deduplicate_by_key(
            indexer.encode(LISTING_FEED.read(spark, source)),
            "message_id",
            *index_columns,
        )
    )


def unseen_levels(spark: SparkSession, source: str) -> DataFrame:
    """Find feed values that are absent from the catalog's indexes and would be silently skipped during encoding."""
    feed_df = LISTING_FEED.read(spark, source)
    reference_df = load_encodable_listings(spark, source)
    return (
        find_unknown_levels(
            feed_df, reference_df, WIDE_FEATURES.categorical, keep=["message_id", KEY]
        )
        .groupBy("column_name", "level")
        .agg(
            count_distinct("message_id").alias("n_messages"),
            count_distinct(KEY).alias("n_listings"),
        )
    )


def feed_profile_shift(spark: SparkSession, source: str) -> DataFrame:
    """Compare the feed's numeric columns with the catalog's to detect drift that affects fitted means and models.

    ``shift`` is the feed mean minus the catalog mean, divided by the catalog standard deviation.
    """
    messages = deduplicate_by_key(
        LISTING_FEED.read(spark, source), "message_id", *ADVERT_NUMERIC_COLUMNS
    )
    return compare_profiles(
        LISTINGS.read(spark, source), messages, ADVERT_NUMERIC_COLUMNS, "feed"
    )
