"""Materialized intermediate tables that survive executor loss and are cleaned up when no longer needed."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.joins import Lookup
from forecourt.session import default_settings
from forecourt.storage import OwnFolders, shared_folder

# Once a table is materialized, its upstream shuffle files are no longer needed.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """Context manager for temporary tables in the shared folder, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders = OwnFolders(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folders.remove_all_but(set())

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet. The result is valid only within the ``with`` block."""
        folder = self._folders.make(f"{shared_folder(self._spark)}/forecourt/work")
        with default_settings(self._spark, SHUFFLE_CLEANUP_CONF):
            df.write.parquet(folder)
        return self._spark.read.schema(df.schema).parquet(folder)

    def keep(self, df: DataFrame) -> Lookup:
        """Materialize and measure ``df``. The result stays valid after the ``with`` block for as long as it is referenced."""
        with default_settings(self._spark, SHUFFLE_CLEANUP_CONF):
            # A DataFrame captures the cleanup setting at creation, so create a new one here.
            return Lookup.measure(df.select("*"))
