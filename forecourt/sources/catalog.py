"""Read named tables in batch or streaming mode, and publish results as catalog tables."""

import json
import zlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from forecourt.reporting import publish_report
from forecourt.storage import new_persistent_path

CATALOG_PREFIX = "catalog:"

# Cap the micro-batch size so that little work is lost if a stream is interrupted while processing a backlog.
BATCH_BYTES = 1 << 40


@dataclass(frozen=True)
class Table:
    """A table's name and declared schema. If no schema is declared, the stored schema is used.

    The ``source`` argument is either ``catalog:<database>`` or a folder in which ``<name>.parquet``
    is a Parquet file or a folder of Parquet files.
    """

    name: str
    schema: StructType | None = None

    def register(self, spark: SparkSession, source: str) -> str:
        """Return the table's name in the session catalog, registering a temp view if ``source`` is a folder."""
        if source.startswith(CATALOG_PREFIX):
            return f"{source.removeprefix(CATALOG_PREFIX)}.{self.name}"
        view_name = f"{self.name}_{zlib.crc32(source.encode()):08x}"
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        reader.parquet(f"{source}/{self.name}.parquet").createOrReplaceTempView(
            view_name
        )
        return view_name

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the table by name from the catalog."""
        df = spark.table(self.register(spark, str(source)))
        return df.select(self.schema.names) if self.schema else df

    def stream(
        self, spark: SparkSession, source: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, picking up files as they are added."""
        reader = create_stream_reader(spark, files_per_batch)
        if str(source).startswith(CATALOG_PREFIX):
            return reader.table(self.register(spark, source)).select(self.schema.names)
        # The file source rejects the path of a single file, but accepts a glob that matches it.
        return reader.schema(self.schema).parquet(f"{source}/{{{self.name}.parquet}}")


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches by file count if given, otherwise by size."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)


def publish_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Save ``df`` as the catalog table ``name``, replacing any existing one, and return the published table.

    The data is written to a new folder under ``location`` (the warehouse by default). The table location is
    then switched atomically, so a failed run leaves the old table in place. The table is only dropped and
    recreated if its schema or format has changed. The old files are kept for active readers, and their folder
    is reported.
    """
    return publish_tables({name: df}, location)[name]


def publish_tables(
    tables: Mapping[str, DataFrame], location: str | None = None
) -> dict[str, DataFrame]:
    """Publish related tables as ``publish_table`` does, updating the catalog only after all of them are written."""
    existing_tables = {
        name for name, df in tables.items() if _is_replaceable(df.sparkSession, name)
    }
    folders = {
        name: new_persistent_path(df.sparkSession, "table", location)
        for name, df in tables.items()
    }
    for name, df in tables.items():
        df.write.parquet(folders[name])
    return {
        name: _point_table_at_folder(name, folders[name], df, name in existing_tables)
        for name, df in tables.items()
    }


def release_name(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists, keeping its files. Raises ``ValueError`` for a managed table."""
    if _is_replaceable(spark, name):
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _point_table_at_folder(
    name: str, folder: str, df: DataFrame, is_replacement: bool
) -> DataFrame:
    spark = df.sparkSession
    if is_replacement:
        metadata = json.loads(
            spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
            ).first()[0]
        )
        if (
            _get_schema_signature(spark.table(name)) == _get_schema_signature(df)
            and metadata.get("provider") == "parquet"
        ):
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {quote_sql_string(folder)}",
                {"name": name},
            )
        else:
            release_name(spark, name)
        publish_report(f"folders that {name} no longer needs", [metadata["location"]])
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(
            name, path=folder, source="parquet", schema=df.schema.toNullable()
        )
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _get_schema_signature(df: DataFrame) -> list[tuple]:
    """Return each column's name, type and ``ml_attr`` metadata, from which Spark ML reads vector sizes."""
    return [
        (field.name, field.dataType.simpleString(), field.metadata.get("ml_attr"))
        for field in df.schema
    ]


def _is_replaceable(spark: SparkSession, name: str) -> bool:
    table_exists = spark.catalog.tableExists(name)
    if table_exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table, so replacing it could destroy data"
        )
    return table_exists
