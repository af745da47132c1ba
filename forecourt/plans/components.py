"""Principal component analysis of listing features and dense vectors."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.ml.moments import collect_moments, vector_moments
from forecourt.ml.pca import principal_components
from forecourt.ml.wide_pca import fit_wide_pca
from forecourt.plans.adverts import (
    KEY,
    NARROW_FEATURES,
    PCA_FEATURES,
    WIDE_FEATURES,
    load_encodable_listings,
)
from forecourt.session import create_local_df
from forecourt.sources.catalog import Table

N_REPORTED_COMPONENTS = 5


def pca_explained_variance(spark: SparkSession, source: str) -> DataFrame:
    """Return the variance explained by each of the first five components of the wide feature vector.

    Features are unscaled, so mileage dominates the first component. See also ``scaled_pca_loadings``.
    """
    pca = fit_wide_pca(
        load_encodable_listings(spark, source), WIDE_FEATURES, N_REPORTED_COMPONENTS
    )
    return create_local_df(
        spark,
        [
            (component, pca.n_features, *metrics)
            for component, *metrics in pca.components.explained()
        ],
        "component int, n_features int, variance double, variance_share double",
    )


def pca_project(spark: SparkSession, source: str) -> DataFrame:
    """Project each listing's wide feature vector onto the first two components, without centring."""
    listings_df = load_encodable_listings(spark, source)
    pca = fit_wide_pca(listings_df, WIDE_FEATURES, len(PCA_FEATURES.numeric))
    return pca.projection.apply(listings_df, PCA_FEATURES.numeric).select(
        KEY, *PCA_FEATURES.numeric
    )


def scaled_pca_loadings(spark: SparkSession, source: str) -> DataFrame:
    """Return the loadings of the first five components of the standardised model features."""
    moments = collect_moments(load_encodable_listings(spark, source), NARROW_FEATURES)
    sorted_terms = sorted(
        moments.predictors(NARROW_FEATURES), key=lambda term: term.name
    )
    components = principal_components(
        moments.pooled().take(sorted_terms), N_REPORTED_COMPONENTS, standardise=True
    )
    return create_local_df(
        spark,
        [
            (component, term.name, loading, variance_ratio)
            for component, _, variance_ratio in components.explained()
            for term, loading in zip(
                components.terms, components.loadings[:, component - 1], strict=True
            )
        ],
        "component int, feature string, loading double, variance_share double",
    )


def dense_pca_variance(
    spark: SparkSession,
    source: str,
    table: str = "embeddings",
    vector: str = "embedding",
    size: int = 64,
) -> DataFrame:
    """Return the variance explained by the first five components of a table's finite vectors of length ``size``."""
    moments = vector_moments(Table(table).read(spark, source), vector, size)
    components = principal_components(moments, N_REPORTED_COMPONENTS)
    return create_local_df(
        spark,
        [
            (component, moments.n, *metrics)
            for component, *metrics in components.explained()
        ],
        "component int, n_rows bigint, variance double, variance_share double",
    )
