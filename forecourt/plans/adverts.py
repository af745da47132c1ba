"""Shared preprocessing, features, train/test split and hyperparameter grids for the price analysis jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from forecourt.functions.missing import has_levels
from forecourt.functions.splitting import Split
from forecourt.ml.features import Features
from forecourt.ml.linear import LinearSetting
from forecourt.ml.trees.setting import TreeSetting
from forecourt.ml.tuning import parameter_grid
from forecourt.operators.cleaning import MeanFill
from forecourt.operators.ordering import top_k_rows
from forecourt.sources.tables import LISTINGS

KEY = "listing_id"
LABEL = "price"
IMPUTED_COLUMNS = ("year", "mileage")
CATEGORICAL_COLUMNS = ("fuel_type", "transmission")

# Sort key for listing versions. Nulls count as oldest, so any message supersedes the catalog row.
VERSION_COLUMNS = ("sent_at", "message_id")

# The price models use the narrow features. PCA reduces the wide features to two components.
NUMERIC_FEATURES = Features(IMPUTED_COLUMNS)
NARROW_FEATURES = Features(IMPUTED_COLUMNS, CATEGORICAL_COLUMNS)
WIDE_FEATURES = Features(IMPUTED_COLUMNS, CATEGORICAL_COLUMNS + IMPUTED_COLUMNS)
PCA_FEATURES = Features(("pc1", "pc2"))

# Train/test split and cross-validation folds.
SPLIT = Split(KEY, seed=12345, training_percent=75, n_folds=5)

# Hyperparameter grids for each model family.
LINEAR_GRID = parameter_grid(
    LinearSetting,
    penalty=[0.5, 0.1, 0.01],
    l1_share=[0.5, 0.7, 1.0],
    fit_intercept=[True, False],
)
FOREST_GRID = parameter_grid(
    TreeSetting,
    kind=["forest"],
    num_trees=[15, 20, 25],
    max_depth=[20],
    max_bins=[23, 27, 30],
)
TREE_GRID = parameter_grid(
    TreeSetting, kind=["tree"], max_depth=[20, 30], max_bins=[40, 60]
)

# Hyperparameters for jobs that fit a single model.
FOREST = TreeSetting("forest", max_depth=20, max_bins=30, num_trees=25)
TREE = TreeSetting("tree", max_depth=20, max_bins=40)
BOOSTED = TreeSetting("boosted", max_depth=3, max_bins=64, num_trees=100, step_size=0.1)


def filled_listings(
    spark: SparkSession, source: str, columns: tuple[str, ...] = IMPUTED_COLUMNS
) -> DataFrame:
    """Load all listings, imputing ``columns`` (year and mileage by default) with their means truncated to integers."""
    listings_df = LISTINGS.read(spark, source)
    return MeanFill.fit(listings_df, columns).apply(listings_df)


def load_encodable_listings(spark: SparkSession, source: str) -> DataFrame:
    """Load imputed listings that have a fuel type and a transmission, with or without a price."""
    return filled_listings(spark, source).filter(has_levels(*CATEGORICAL_COLUMNS))


def load_modelling_listings(spark: SparkSession, source: str) -> DataFrame:
    """Load imputed listings suitable for training or evaluating a price model."""
    return filter_modelling_listings(filled_listings(spark, source))


def filter_modelling_listings(imputed_df: DataFrame) -> DataFrame:
    """Keep listings that have a price, a fuel type and a transmission."""
    return imputed_df.filter(col(LABEL).isNotNull() & has_levels(*CATEGORICAL_COLUMNS))


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each listing. Each task shuffles only its own latest row per listing."""
    return top_k_rows(
        versions_df,
        [desc_nulls_last(name) for name in VERSION_COLUMNS],
        1,
        within=[KEY],
    ).drop("place")
