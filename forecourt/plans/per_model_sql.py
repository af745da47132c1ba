"""DuckDB SQL for the jobs in ``per_model`` whose results are exact."""

from forecourt.plans.adverts_sql import (
    IS_TRAINING,
    union_all_sql,
    build_grouped_regression_sql,
)

PER_MODEL_TOP_PRICED = """
SELECT listing_id, model,
       (row_number() OVER (PARTITION BY model ORDER BY price DESC NULLS LAST, listing_id))::INT AS place,
       year, mileage, price
FROM listings QUALIFY place <= 10
"""

PER_MODEL_CONSTANT_COLUMNS = union_all_sql(
    ["year", "transmission", "mileage", "fuel_type", "engine_size"],
    """SELECT model, '{0}' AS column_name, count(*) FILTER (NOT {missing}) AS n_values,
              count(DISTINCT {0}) FILTER (NOT {missing}) AS n_distinct, n_distinct <= 1 AS droppable
       FROM listings GROUP BY model""",
)

PER_MODEL_MEAN_FILL = """
SELECT listing_id, model,
       coalesce(year, trunc(avg(year) OVER own), trunc(avg(year) OVER ()), 0)::INT AS year,
       coalesce(mileage, trunc(avg(mileage) OVER own), trunc(avg(mileage) OVER ()), 0)::INT AS mileage,
       listings.year IS NULL AS year_filled, listings.mileage IS NULL AS mileage_filled
FROM listings WINDOW own AS (PARTITION BY model)
"""

PER_MODEL_REGRESSION = f"""
WITH complete AS (
    SELECT *, {IS_TRAINING} AS training FROM listings
    WHERE year IS NOT NULL AND mileage IS NOT NULL AND price IS NOT NULL
)
SELECT complete.model, count(*) FILTER (training) AS n_train, count(*) FILTER (NOT training) AS n_test,
       intercept, coef_year, coef_mileage,
       sqrt(avg((intercept + coef_year * year + coef_mileage * mileage - price) ** 2) FILTER (NOT training))
           AS test_rmse
FROM complete
LEFT JOIN {build_grouped_regression_sql("complete WHERE training", "model", "n >= 10 AND r2 <= 0.9999")} fits
    ON fits.model IS NOT DISTINCT FROM complete.model
GROUP BY complete.model, intercept, coef_year, coef_mileage
"""
