"""Retrain the random forest price model on listings updated from the feed, and keep the better version."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from forecourt.functions.errors import error_metrics
from forecourt.ml.tuning import nulls_last_key
from forecourt.operators.cleaning import MeanFill
from forecourt.plans.adverts import (
    IMPUTED_COLUMNS,
    KEY,
    LABEL,
    NARROW_FEATURES,
    SPLIT,
    get_latest_versions,
    filter_modelling_listings,
)
from forecourt.plans.feed import Pricer
from forecourt.reporting import publish_report
from forecourt.session import map_concurrently
from forecourt.sources.tables import LISTING_FEED, LISTINGS
from forecourt.storage import (
    checkpoint,
    list_paths,
    new_scratch_path,
    read_json,
    temporary_copy,
    get_warehouse_folder,
    write_json,
)


@dataclass(frozen=True)
class PricerVersions:
    """A file-based registry of ``Pricer`` versions, with an append-only log that tracks the current one.

    Nothing is overwritten, so a failed run leaves the current version in place, and it is possible to
    roll back to an earlier one.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None = None) -> "PricerVersions":
        """Open the registry in ``folder``, or in the warehouse by default."""
        return cls(spark, folder or f"{get_warehouse_folder(spark)}/price-model")

    def add(self, pricer: Pricer) -> str:
        """Save a pricer as a new version and return the version name."""
        location = new_scratch_path(self.spark, "version", self.folder)
        pricer.save(location)
        return location.rpartition("/")[2]

    def load(self, version: str) -> Pricer:
        """Load a saved version."""
        return Pricer.load(self.spark, f"{self.folder}/{version}")

    def make_current(self, version: str) -> None:
        """Set the version used for pricing. Fails if the version was not fully saved."""
        self.load(version)
        write_json(
            self.spark,
            f"{self.folder}/current/{len(self._log()):09d}.json",
            {"version": version},
        )

    def current(self) -> str | None:
        """Return the name of the current version, or None if none has been set."""
        log_paths = self._log()
        return read_json(self.spark, log_paths[-1])["version"] if log_paths else None

    def _log(self) -> list[str]:
        return list_paths(self.spark, f"{self.folder}/current/*.json")


def retrain_price_model(
    spark: SparkSession, source: str, work_dir: str | None = None
) -> DataFrame:
    """Train the forest before and after applying feed updates, and promote the new model only if its RMSE is lower.

    Both models impute missing values with the means of the original listings, and learn their category levels
    and trees from the training set only. They are saved as ``PricerVersions`` in ``work_dir`` (the warehouse by
    default), and the saved models are compared on the updated test listings that both can score. On a tie, or
    if there are no such listings, the old model is set as the current version.
    """
    listings = LISTINGS.read(spark, source).select(KEY, LABEL, *NARROW_FEATURES.columns)
    updated_df = upsert_listings(listings, LISTING_FEED.read(spark, source))
    imputer = MeanFill.fit(listings, IMPUTED_COLUMNS)
    registry = PricerVersions.open(spark, work_dir)

    def train_and_register(train_df: DataFrame) -> str:
        return registry.add(Pricer.fit(train_df, imputer))

    # The updated listings are read three times, so materialize them with the train/test flag to hash each key only once.
    with temporary_copy(
        updated_df.withColumn("_training", SPLIT.is_training())
    ) as updated_df:
        train_dfs = {
            "old": listings.filter(SPLIT.is_training()),
            "new": updated_df.filter("_training").drop("_training"),
        }
        versions = dict(
            zip(
                train_dfs,
                map_concurrently(spark, train_and_register, train_dfs.values()),
                strict=True,
            )
        )
        prediction_cols = [f"{variant}_prediction" for variant in versions]
        scored_df = filter_modelling_listings(
            imputer.apply(updated_df.filter("NOT _training"))
        )
        for version, prediction_col in zip(
            versions.values(), prediction_cols, strict=True
        ):
            scored_df = registry.load(version).forest.predict(scored_df, prediction_col)
        scored_df = checkpoint(scored_df.select(KEY, LABEL, *prediction_cols).dropna())

    rmse_exprs = (
        rmse
        for prediction_col in prediction_cols
        for rmse in error_metrics(LABEL, prediction_col, ["rmse"])
    )
    n_test, old_rmse, new_rmse = scored_df.agg(count("*"), *rmse_exprs).first()
    promoted = nulls_last_key(new_rmse) < nulls_last_key(old_rmse)
    publish_report(
        "test errors by version",
        {"n_test": n_test, "old_rmse": old_rmse, "new_rmse": new_rmse},
    )
    registry.make_current(versions["new" if promoted else "old"])
    publish_report(
        "stored versions",
        {"folder": registry.folder, **versions, "current": registry.current()},
    )
    return scored_df.withColumn("promoted", lit(promoted))


def upsert_listings(listings: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert the latest feed message for each listing into ``listings``."""
    latest_df = get_latest_versions(messages).select(listings.columns)
    return listings.join(messages.select(KEY).distinct(), KEY, "anti").unionByName(
        latest_df
    )
