"""Datasets for exploratory charts and statistics. Missing year and mileage values are imputed first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, when

from forecourt.operators import charts, correlation, profiling
from forecourt.operators.cleaning import MeanFill
from forecourt.operators.ordering import with_running_totals
from forecourt.plans.adverts import (
    IMPUTED_COLUMNS,
    KEY,
    LABEL,
    WIDE_FEATURES,
    load_encodable_listings,
    filled_listings,
)
from forecourt.plans.cleansing import typed_uploads
from forecourt.sources.tables import ADVERT_NUMERIC_COLUMNS, LISTINGS

CHARTS = {
    "year_transmission": ("year", "transmission"),
    "year_fuel": ("year", "fuel_type"),
    "year_engine": ("year", "engine_size"),
    "year": ("year",),
    "fuel": ("fuel_type",),
}
SCATTER_PLOTS = {
    "year_price": ("year", "price"),
    "year_mileage": ("year", "mileage"),
    "mileage_price": ("mileage", "price"),
}
BIN_WIDTHS = {"year": 1, "mileage": 5000, "price": 1000}
FIRST_RECENT_YEAR = 2012

CHART_COLUMN_ALIASES = {"n_rows": "n_listings", "mean": "mean_price"}


def mean_price_by_year_transmission(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean price by imputed year and transmission from the raw, untyped uploads."""
    uploads = typed_uploads(spark, source)
    imputed_df = MeanFill.fit(uploads, ["year"]).apply(uploads)
    return charts.group_means(
        imputed_df, CHARTS["year_transmission"], LABEL
    ).withColumnsRenamed(CHART_COLUMN_ALIASES)


def explore_listings(spark: SparkSession, source: str) -> DataFrame:
    """Compute listing counts and mean prices for each grouping set in ``CHARTS``.

    Columns outside a chart's grouping set are null. A NaN engine size is treated as null.
    """
    listings = filled_listings(spark, source, ("year",))
    listings = listings.withColumn(
        "engine_size", when(~isnan("engine_size"), col("engine_size"))
    )
    return charts.chart_means(listings, CHARTS, LABEL).withColumnsRenamed(
        CHART_COLUMN_ALIASES
    )


def filter_recent_listings(spark: SparkSession, source: str) -> DataFrame:
    """Return listings from 2012 onwards, with only the columns needed for the price-by-fuel chart."""
    listings = LISTINGS.read(spark, source)
    recent_df = MeanFill.fit(listings, ["year"]).apply_where(
        listings, "year", lambda year: year >= FIRST_RECENT_YEAR
    )
    return recent_df.select(KEY, "year", "fuel_type", LABEL)


def sort_listings(spark: SparkSession, source: str) -> DataFrame:
    """Rank all listings by ascending year and, separately, by ascending mileage, breaking ties by ID."""
    listings = LISTINGS.read(spark, source).select(KEY, *IMPUTED_COLUMNS, LABEL)
    imputer, n_rows = MeanFill.fit_and_count(listings, IMPUTED_COLUMNS)
    sort_keys = {f"{name}_place": [col(name), col(KEY)] for name in IMPUTED_COLUMNS}
    return with_running_totals(imputer.apply(listings), sort_keys, n_rows)


def describe_columns(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of mileage and price."""
    stats = ["n_values", "mean", "stddev", "min_value", "max_value"]
    return profiling.describe(
        filled_listings(spark, source, ("mileage",)), ["mileage", LABEL], stats
    )


def exact_medians(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact medians of year, mileage and price."""
    return profiling.exact_medians(
        filled_listings(spark, source), [*IMPUTED_COLUMNS, LABEL]
    )


def column_skewness(spark: SparkSession, source: str) -> DataFrame:
    """Compute the skewness of year, mileage and price. Negative values indicate a long left tail."""
    return profiling.describe(
        filled_listings(spark, source),
        [*IMPUTED_COLUMNS, LABEL],
        ["n_values", "skewness"],
    )


def histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute year, mileage and price histograms, with the count and proportion of each non-empty bin."""
    return charts.histograms(
        filled_listings(spark, source), BIN_WIDTHS
    ).withColumnsRenamed(CHART_COLUMN_ALIASES)


def scatter_series(spark: SparkSession, source: str) -> DataFrame:
    """Count listings at each distinct point in the pairwise scatter plots of year, mileage and price."""
    return charts.scatter_points(
        filled_listings(spark, source), SCATTER_PLOTS
    ).withColumnsRenamed(CHART_COLUMN_ALIASES)


def scatter_density(spark: SparkSession, source: str) -> DataFrame:
    """Count listings on a 100 x 100 grid of price against mileage, so the plot scales to any table size."""
    listings = filled_listings(spark, source, ("mileage",))
    return charts.scatter_density(listings, "mileage", LABEL).withColumnsRenamed(
        CHART_COLUMN_ALIASES
    )


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns, using listings where all four are present."""
    return correlation.correlation_matrix(
        filled_listings(spark, source), ADVERT_NUMERIC_COLUMNS
    )


def price_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Correlate price with each frequency index and with the year and mileage values.

    An index ranks levels by frequency, so it carries different information from the underlying value.
    """
    return correlation.label_correlations(
        load_encodable_listings(spark, source), LABEL, WIDE_FEATURES.categorical
    )
