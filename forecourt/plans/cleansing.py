"""Type casting for uploaded listings, and imputation or removal of missing values."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import cleaning
from forecourt.plans.adverts import IMPUTED_COLUMNS
from forecourt.reporting import publish_report
from forecourt.session import create_local_df
from forecourt.sources.tables import (
    ADVERT_SCHEMA,
    ADVERT_NUMERIC_COLUMNS,
    LISTING_UPLOADS,
    LISTINGS,
)


def typed_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Cast uploaded listings to the declared schema. Numeric fields that are not plain numbers become null."""
    return cleaning.cast_columns(LISTING_UPLOADS.read(spark, source), ADVERT_SCHEMA)


def clean_listings(spark: SparkSession, source: str) -> DataFrame:
    """Cast uploaded listings, mean-impute year and mileage, and audit missing values."""
    audit = cleaning.fill_and_audit(
        typed_uploads(spark, source),
        IMPUTED_COLUMNS,
        before=ADVERT_SCHEMA.names,
        after=ADVERT_SCHEMA.names,
    )
    publish_report(
        "missing cells", {"before": audit.missing_before, "after": audit.missing_after}
    )
    return audit.rows


def cast_failures(spark: SparkSession, source: str) -> DataFrame:
    """Count the occurrences of each uploaded value that fails to cast to its declared type."""
    return cleaning.count_cast_failures(
        LISTING_UPLOADS.read(spark, source), ADVERT_SCHEMA
    )


def missing_counts(spark: SparkSession, source: str) -> DataFrame:
    """Each advert column's missing cells before and after year and mileage are filled."""
    audit = cleaning.fill_and_audit(
        LISTINGS.read(spark, source),
        IMPUTED_COLUMNS,
        before=ADVERT_SCHEMA.names,
        after=ADVERT_SCHEMA.names,
    )
    return create_local_df(
        spark,
        [
            (name, audit.n_rows, audit.missing_before[name], audit.missing_after[name])
            for name in ADVERT_SCHEMA.names
        ],
        "column_name string, n_rows bigint, missing_before bigint, missing_after bigint",
    )


def column_means(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean and imputation value of each numeric listing column."""
    return cleaning.column_means(LISTINGS.read(spark, source), ADVERT_NUMERIC_COLUMNS)


def drop_missing(spark: SparkSession, source: str) -> DataFrame:
    """Drop listings with any missing value, as an alternative to imputation."""
    return cleaning.drop_missing(LISTINGS.read(spark, source), ADVERT_SCHEMA.names)
