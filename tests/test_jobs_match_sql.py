"""Test each job expressible in SQL against its reference query on typical, edge-case, constant and empty tables."""

import pytest

from forecourt.plans import (
    adverts,
    adverts_sql,
    appraisals,
    appraisals_sql,
    cleansing,
    cleansing_sql,
    explanations,
    explanations_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    inspection,
    inspection_sql,
    per_model,
    per_model_sql,
    validation,
    validation_sql,
)
from forecourt.streaming import (
    monitors,
    monitors_sql,
    refit,
    refit_sql,
    scoring,
    scoring_sql,
    upsert,
    upsert_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    adverts.filled_listings: adverts_sql.FILLED_LISTINGS,
    inspection.schema_describe: inspection_sql.DECLARED_COLUMNS,
    inspection.preview_rows: inspection_sql.PREVIEW_ROWS,
    inspection.top_priced_listings: inspection_sql.TOP_PRICED_LISTINGS,
    inspection.missing_flags: inspection_sql.MISSING_FLAGS,
    inspection.mileage_counts: inspection_sql.MILEAGE_COUNTS,
    cleansing.typed_uploads: cleansing_sql.TYPED_UPLOADS,
    cleansing.clean_listings: cleansing_sql.CLEAN_LISTINGS,
    cleansing.cast_failures: cleansing_sql.CAST_FAILURES,
    cleansing.missing_counts: cleansing_sql.MISSING_COUNTS,
    cleansing.column_means: cleansing_sql.COLUMN_MEANS,
    cleansing.drop_missing: cleansing_sql.DROP_MISSING,
    exploration.mean_price_by_year_transmission: exploration_sql.MEAN_PRICE_BY_YEAR_TRANSMISSION,
    exploration.explore_listings: exploration_sql.EXPLORE_LISTINGS,
    exploration.filter_recent_listings: exploration_sql.FILTER_RECENT_LISTINGS,
    exploration.sort_listings: exploration_sql.SORT_LISTINGS,
    exploration.describe_columns: exploration_sql.DESCRIBE_COLUMNS,
    exploration.exact_medians: exploration_sql.EXACT_MEDIANS,
    exploration.column_skewness: exploration_sql.COLUMN_SKEWNESS,
    exploration.histograms: exploration_sql.HISTOGRAMS,
    exploration.scatter_series: exploration_sql.SCATTER_SERIES,
    exploration.scatter_density: exploration_sql.SCATTER_DENSITY,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.price_correlations: exploration_sql.PRICE_CORRELATIONS,
    features.string_index: features_sql.STRING_INDEX,
    features.one_hot_encode: features_sql.ONE_HOT_ENCODE,
    features.narrow_features: features_sql.NARROW_FEATURES,
    features.wide_features: features_sql.WIDE_FEATURES,
    features.publish_training_tables: features_sql.TRAINING_TABLES,
    features.standard_scale: features_sql.STANDARD_SCALE,
    features.vector_index: features_sql.VECTOR_INDEX,
    features.train_test_split: features_sql.TRAIN_TEST_SPLIT,
    explanations.least_squares_coefficients: explanations_sql.LEAST_SQUARES_COEFFICIENTS,
    validation.error_by_fuel_type: validation_sql.ERROR_BY_FUEL_TYPE,
    validation.out_of_fold_predictions: validation_sql.OUT_OF_FOLD_PREDICTIONS,
    validation.split_first_evaluation: validation_sql.SPLIT_FIRST_EVALUATION,
    validation.fill_versus_drop: validation_sql.FILL_VERSUS_DROP,
    validation.feature_set_comparison: validation_sql.FEATURE_SET_COMPARISON,
    appraisals.percent_errors: appraisals_sql.PERCENT_ERRORS,
    appraisals.regression_metrics: appraisals_sql.REGRESSION_METRICS,
    appraisals.percent_error_summary: appraisals_sql.PERCENT_ERROR_SUMMARY,
    appraisals.model_versus_appraisers: appraisals_sql.MODEL_VERSUS_APPRAISERS,
    feed.index_round_trip: feed_sql.INDEX_ROUND_TRIP,
    feed.unseen_levels: feed_sql.UNSEEN_LEVELS,
    feed.feed_profile_shift: feed_sql.FEED_PROFILE_SHIFT,
    per_model.per_model_top_priced: per_model_sql.PER_MODEL_TOP_PRICED,
    per_model.per_model_constant_columns: per_model_sql.PER_MODEL_CONSTANT_COLUMNS,
    per_model.per_model_mean_fill: per_model_sql.PER_MODEL_MEAN_FILL,
    per_model.per_model_regression: per_model_sql.PER_MODEL_REGRESSION,
    monitors.stream_missing_counts: monitors_sql.DAILY_MISSING_CELLS,
    monitors.stream_mean_price: monitors_sql.WEEKLY_MEAN_PRICES,
    monitors.stream_error_metrics: monitors_sql.DAILY_APPRAISAL_ERRORS,
    scoring.stream_score_listings: scoring_sql.SCORED_MESSAGES,
    refit.stream_linear_refit: refit_sql.DAILY_PRICE_MODELS,
    upsert.stream_upsert_listings: upsert_sql.CURRENT_LISTINGS,
}


@pytest.mark.parametrize(
    "source", ["small", "awkward", "uniform", "empty"], indirect=True
)
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, source, job):
    assert_matches_sql(job(spark, source), source, SQL_BY_JOB[job])
