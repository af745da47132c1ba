"""DuckDB reference queries for the jobs in ``appraisals``."""

from forecourt.plans.adverts_sql import PREPROCESSING_CTES
from forecourt.plans.validation_sql import SCORED

ERRORS_SUBQUERY = """(
    SELECT *, estimate - price AS error, 100 * (estimate - price) / nullif(price, 0) AS per_error
    FROM (SELECT DISTINCT * REPLACE (if(isfinite(estimate), estimate, NULL) AS estimate) FROM appraisals)
)"""

PERCENT_ERRORS = (
    f"SELECT appraisal_id, price, estimate, per_error FROM {ERRORS_SUBQUERY}"
)

REGRESSION_METRICS = f"""
SELECT appraiser, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse, avg(error * error) AS mse,
       avg(abs(error)) AS mae, 1 - mse / nullif(var_pop(price), 0) AS r2
FROM {ERRORS_SUBQUERY} WHERE error IS NOT NULL GROUP BY appraiser
"""

PERCENT_ERROR_SUMMARY = f"""
SELECT appraiser, count(per_error) AS n_used, count(*) - count(per_error) AS n_skipped,
       avg(abs(per_error)) AS mean_abs_pct, min(abs(per_error)) AS min_abs_pct, max(abs(per_error)) AS max_abs_pct
FROM {ERRORS_SUBQUERY} GROUP BY appraiser
"""

MODEL_VERSUS_APPRAISERS = f"""
WITH RECURSIVE {PREPROCESSING_CTES}, {SCORED}
SELECT appraiser, count(*) AS n_rows, sqrt(avg(error * error)) AS appraiser_rmse,
       sqrt(avg((prediction - appraisal.price) ** 2)) AS model_rmse
FROM {ERRORS_SUBQUERY} appraisal JOIN scored USING (listing_id)
WHERE error IS NOT NULL AND prediction IS NOT NULL AND NOT training
GROUP BY appraiser
"""
