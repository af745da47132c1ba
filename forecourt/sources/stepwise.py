"""Parquet tables written incrementally in numbered steps, such as micro-batches or grid search fits.

Each step is written to a hidden staging folder and committed by renaming it once complete. Retrying a
step after an interruption is therefore idempotent: readers never see duplicated or overwritten rows.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from forecourt.reporting import publish_report
from forecourt.session import create_local_df, map_concurrently
from forecourt.sources.catalog import release_name, quote_sql_string
from forecourt.storage import OwnFolders, exists, list_paths


class AppendedTable:
    """A table to which each step appends rows, stored as plain Parquet partitioned by ``step``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema.toNullable()
        self.written = OwnFolders(spark)

    def has(self, step: int) -> bool:
        """Return whether the step is committed. The cost does not depend on the number of steps."""
        return exists(self.spark, f"{self.folder}/step={step}")

    def write(self, step: int, df: DataFrame, *partition_by: str) -> None:
        """Write ``df`` as the given step, unless that step is already committed."""
        if not self.has(step):
            staging_path = self.written.make(f"{self.folder}/_draft")
            df.write.partitionBy(*partition_by).parquet(staging_path)
            self.written.rename(staging_path, f"{self.folder}/step={step}")

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the given ``folders`` of the table, or all steps by default."""
        if folders is None:
            folders = [self.folder] if exists(self.spark, self.folder) else []
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(*folders)
        )

    def publish(self, name: str) -> None:
        """Expose the committed steps as the catalog table ``name``."""
        _register_in_catalog(
            self,
            name,
            f"({self.schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true)",
        )
        self.spark.catalog.refreshTable(name)


class CopyOnWriteTable:
    """A catalog table in which each step rewrites only the buckets that it changes.

    Each bucket is a partition of the catalog table, located in the latest step that wrote it. Rows can be
    updated and inserted, but a bucket cannot be emptied. The full folder is listed only at initialization.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, schema: StructType):
        self.spark, self.name = spark, name
        self.steps = AppendedTable(spark, folder, schema)
        self._published: dict[int, str | None] | None = None
        self._inherited = set(list_paths(spark, f"{folder}/step=*"))
        self._last_step = max(map(_parse_partition_value, self._inherited), default=-1)
        self._locations = self._buckets_in("*")

    def last_step(self) -> int:
        """Return the latest committed step, or -1 if there is none."""
        return self._last_step

    def write(self, step: int, df: DataFrame, bucket: Column | int = 0) -> None:
        """Replace each ``bucket`` present in ``df`` with the corresponding rows of ``df``.

        Steps from this run that were fully superseded before this write are then deleted, so readers of the
        previous version keep their files. Superseded steps from earlier runs are only reported.
        """
        previous_steps = self._steps_in_use()
        self.steps.write(step, df.withColumn("bucket", lit(bucket)), "bucket")
        self._last_step, self._locations = step, self._locations | self._buckets_in(
            step
        )
        retained_steps = previous_steps | self._steps_in_use()
        self.steps.written.remove_all_but(retained_steps)
        if obsolete_steps := sorted(self._inherited - retained_steps):
            publish_report(f"folders that {self.name} no longer needs", obsolete_steps)
            self._inherited &= retained_steps

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given ``buckets``, or of all buckets by default."""
        return self.steps.read(
            [
                folder
                for bucket, folder in self._locations.items()
                if buckets is None or bucket in buckets
            ]
        )

    def publish(self) -> None:
        """Point the catalog table's partitions at the current version of their buckets."""
        if self._published is None:
            columns_ddl = f"({self.steps.schema.toDDL()}, bucket BIGINT)"
            _register_in_catalog(
                self.steps,
                self.name,
                f"{columns_ddl} USING parquet PARTITIONED BY (bucket)",
            )
            partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            self._published = dict.fromkeys(
                _parse_partition_value(partition) for (partition,) in partitions
            )
        add_clauses, relocate_clauses = [], []
        for bucket, folder in self._locations.items():
            if bucket not in self._published:
                add_clauses.append(
                    f"PARTITION (bucket = {bucket}) LOCATION {quote_sql_string(folder)}"
                )
            elif folder != self._published[bucket]:
                relocate_clauses.append(
                    f"PARTITION (bucket = {bucket}) SET LOCATION {quote_sql_string(folder)}"
                )
        alter_clauses = (
            [f"ADD {' '.join(add_clauses)}", *relocate_clauses]
            if add_clauses
            else relocate_clauses
        )
        map_concurrently(
            self.spark,
            lambda clause: self.spark.sql(f"ALTER TABLE {self.name} {clause}"),
            alter_clauses,
        )
        self._published = dict(self._locations)

    def _steps_in_use(self) -> set[str]:
        return {location.rpartition("/")[0] for location in self._locations.values()}

    def _buckets_in(self, step_pattern: int | str) -> dict[int, str]:
        folders = list_paths(
            self.spark, f"{self.steps.folder}/step={step_pattern}/bucket=*"
        )
        sorted_folders = sorted(
            folders,
            key=lambda folder: _parse_partition_value(folder.rpartition("/")[0]),
        )
        return {_parse_partition_value(folder): folder for folder in sorted_folders}


def _register_in_catalog(table: AppendedTable, name: str, table_ddl: str) -> None:
    """Create the catalog table, unless an earlier run already created it for this folder."""
    spark = table.spark
    comment = f"Kept in {table.folder}"
    if (
        not spark.catalog.tableExists(name)
        or spark.catalog.getTable(name).description != comment
    ):
        release_name(spark, name)
        spark.sql(
            f"CREATE TABLE {name} {table_ddl} LOCATION {quote_sql_string(table.folder)} COMMENT {quote_sql_string(comment)}"
        )


def _parse_partition_value(partition: str) -> int:
    return int(partition.rpartition("=")[2])
