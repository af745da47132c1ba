"""Inspect and profile the raw tables before cleaning."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc_nulls_last, lit

from forecourt.operators import cleaning, profiling
from forecourt.operators.charts import value_counts
from forecourt.operators.ordering import top_k_rows
from forecourt.plans.adverts import KEY, LABEL
from forecourt.reporting import publish_report
from forecourt.sources.catalog import Table
from forecourt.sources.tables import (
    ADVERT_SCHEMA,
    LISTING_FEED,
    LISTING_UPLOADS,
    LISTINGS,
)


def schema_describe(spark: SparkSession, source: str) -> DataFrame:
    """Describe each listing table's declared schema and flag the columns that actually contain nulls."""
    audits = (
        profiling.audit_schema(Table(name).read(spark, source)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in (LISTINGS.name, LISTING_UPLOADS.name, LISTING_FEED.name)
    )
    return reduce(DataFrame.unionByName, audits)


def preview_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the five listings with the lowest IDs."""
    return LISTINGS.read(spark, source).orderBy(KEY).limit(5)


def top_priced_listings(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most expensive listings, with null prices last and ties broken by ascending ID."""
    top_priced_df = top_k_rows(
        LISTINGS.read(spark, source), [desc_nulls_last(LABEL), asc(KEY)], 10
    )
    return top_priced_df.select(KEY, "place", *ADVERT_SCHEMA.names)


def profile_listings(spark: SparkSession, source: str) -> DataFrame:
    """Profile the type, counts, moments, quartiles and range of each listing column as stored.

    Use this to identify data quality issues before cleaning. Distinct counts and quartiles are approximate.
    """
    listings = Table(LISTINGS.name).read(spark, source).drop(KEY)
    publish_report(
        "nullable columns", {field.name: field.nullable for field in listings.schema}
    )
    return profiling.profile(listings).drop("nullable")


def summary_stats(
    spark: SparkSession, source: str, table: str = "lineitem"
) -> DataFrame:
    """Compute counts, moments, quartiles and ranges for the numeric and string columns of any table."""
    return profiling.profile(Table(table).read(spark, source)).drop(
        "ordinal", "data_type", "nullable", "n_missing"
    )


def approx_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of each listing column to identify those suitable for encoding."""
    return profiling.approx_distinct_counts(LISTINGS.read(spark, source).drop(KEY))


def missing_flags(spark: SparkSession, source: str) -> DataFrame:
    """Flag and count the missing values in each listing."""
    return cleaning.flag_missing(
        LISTINGS.read(spark, source), ADVERT_SCHEMA.names
    ).drop(*ADVERT_SCHEMA.names)


def mileage_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count listings by mileage, including null."""
    return value_counts(LISTINGS.read(spark, source), "mileage").withColumnRenamed(
        "n_rows", "n_listings"
    )
