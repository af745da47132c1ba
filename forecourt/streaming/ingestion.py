"""Incremental ingestion of listing CSV files from a landing folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from forecourt.sources.catalog import create_stream_reader
from forecourt.sources.csv_files import parse_lines, read_lines
from forecourt.sources.tables import ADVERT_SCHEMA
from forecourt.storage import new_persistent_path
from forecourt.streaming.runner import route_to_sinks


def ingest_advert_files(
    spark: SparkSession,
    source: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    table: str = "ingested_listings",
    file_name: Column | None = None,
) -> DataFrame:
    """Ingest each new file in ``source`` exactly once and return line counts and the price sum per file.

    Valid records are appended to ``work_dir/loaded``, registered in the catalog as ``table``. Malformed
    lines are written unchanged, with their file name, to ``work_dir/quarantine``.
    """
    lines = read_lines(create_stream_reader(spark, files_per_batch), source, file_name)
    loaded, quarantined = route_to_sinks(
        parse_lines(lines, ADVERT_SCHEMA),
        work_dir or new_persistent_path(spark, "ingestion"),
        {
            "loaded": lambda df: df.filter(~col("malformed")).select(
                "file_name", *ADVERT_SCHEMA.names
            ),
            "quarantine": lambda df: df.filter("malformed").select("file_name", "line"),
        },
        {"loaded": table},
    )
    outcomes = loaded.select(
        "file_name", "price", lit(True).alias("loaded")
    ).unionByName(
        quarantined.select("file_name", lit(False).alias("loaded")),
        allowMissingColumns=True,
    )
    return outcomes.groupBy("file_name").agg(
        count_if("loaded").alias("n_loaded"),
        count_if(~col("loaded")).alias("n_quarantined"),
        zeroifnull(F.sum("price")).alias("price_sum"),
    )
