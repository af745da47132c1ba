"""DuckDB SQL for the jobs in ``validation``."""

from forecourt.plans.adverts_sql import (
    FOLD,
    IS_TRAINING,
    LEAST_SQUARES_CTES,
    NARROW_TERMS,
    NUMERIC_TERMS,
    PREPROCESSING_CTES,
    build_grouped_regression_sql,
    build_prediction_sql,
    build_preprocessing_ctes,
)

# Must follow the preprocessing CTEs. Defines ``scored``: all modelled listings, scored by a model fit on the training rows.
SCORED = f"""
cases AS (SELECT *, 0 AS fit, {NARROW_TERMS} AS terms, {IS_TRAINING} AS training FROM modelled),
examples AS (FROM cases WHERE training),
{LEAST_SQUARES_CTES},
scored AS {build_prediction_sql("FROM cases")}"""

ERROR_BY_FUEL_TYPE = f"""
WITH RECURSIVE {PREPROCESSING_CTES}, {SCORED}
SELECT fuel_type, count(*) FILTER (training) AS n_train, count(error) AS n_test,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM (SELECT *, if(training, NULL, prediction - price) AS error FROM scored)
GROUP BY fuel_type HAVING n_train > 0
"""

OUT_OF_FOLD_PREDICTIONS = f"""
WITH RECURSIVE {PREPROCESSING_CTES},
cases AS (SELECT *, {FOLD} AS fold, {NARROW_TERMS} AS terms FROM modelled),
examples AS (FROM (SELECT *, unnest(range(5)) AS fit FROM cases) WHERE fit <> fold),
{LEAST_SQUARES_CTES}
SELECT listing_id, fold, price, prediction FROM {build_prediction_sql("SELECT *, fold AS fit FROM cases")}
"""

SPLIT_FIRST_EVALUATION = f"""
WITH RECURSIVE {build_preprocessing_ctes(f"listings WHERE {IS_TRAINING}")}, {SCORED}
SELECT (SELECT fill_year FROM fills) AS fill_year, (SELECT fill_mileage FROM fills) AS fill_mileage,
       (SELECT count(*) FROM examples) AS n_train, count(*) - count(error) AS n_unseen, count(error) AS n_test,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       1 - avg(error * error) / nullif(var_pop(price) FILTER (error IS NOT NULL), 0) AS r2
FROM (SELECT price, prediction - price AS error FROM scored WHERE NOT training)
"""

FILL_VERSUS_DROP = f"""
WITH {build_preprocessing_ctes(f"listings WHERE price IS NOT NULL AND {IS_TRAINING}")},
complete AS (FROM listings WHERE year IS NOT NULL AND mileage IS NOT NULL AND price IS NOT NULL),
examples AS (
    FROM (SELECT 'fill' AS strategy, * FROM filled UNION ALL SELECT 'drop', * FROM complete)
    WHERE price IS NOT NULL AND {IS_TRAINING}
),
test AS (FROM complete WHERE NOT {IS_TRAINING})
SELECT strategy, coalesce(n, 0) AS n_train, (SELECT count(*) FROM test) AS n_test, coef_year, coef_mileage,
       (SELECT sqrt(avg((intercept + coef_year * year + coef_mileage * mileage - price) ** 2)) FROM test) AS test_rmse
FROM unnest(['fill', 'drop']) strategies(strategy)
LEFT JOIN {build_grouped_regression_sql("examples", "strategy", "r2 < 1 - 1e-12")} USING (strategy)
"""

FEATURE_SET_COMPARISON = f"""
WITH RECURSIVE {PREPROCESSING_CTES},
sized AS (SELECT *, {IS_TRAINING} AS training FROM modelled WHERE isfinite(engine_size)),
seen AS (
    FROM sized
    QUALIFY bool_or(training) OVER (PARTITION BY fuel_type) AND bool_or(training) OVER (PARTITION BY transmission)
),
cases AS (
    SELECT *, 'numeric' AS fit, {NUMERIC_TERMS} AS terms FROM seen
    UNION ALL SELECT *, 'narrow', {NARROW_TERMS} FROM seen
    UNION ALL SELECT *, 'with_engine', {NARROW_TERMS} || [{{term: 'engine_size', x: engine_size::DOUBLE}}] FROM seen
),
examples AS (FROM cases WHERE training),
{LEAST_SQUARES_CTES}
SELECT fit AS feature_set, count(*) FILTER (training) AS n_train, count(*) FILTER (NOT training) AS n_test,
       sqrt(avg((prediction - price) ** 2) FILTER (training)) AS train_rmse,
       sqrt(avg((prediction - price) ** 2) FILTER (NOT training)) AS test_rmse
FROM unnest(['numeric', 'narrow', 'with_engine']) fits(fit) LEFT JOIN {build_prediction_sql("FROM cases")} USING (fit)
GROUP BY fit
"""
