"""DuckDB reference query for the final output of the stream in ``scoring``."""

from forecourt.plans.adverts_sql import (
    HAS_CATEGORICAL_VALUES,
    LEAST_SQUARES_CTES,
    NARROW_TERMS,
    PREPROCESSING_CTES,
    build_prediction_sql,
)
from forecourt.plans.feed_sql import MESSAGES_CTE

SCORED_MESSAGES = f"""
WITH RECURSIVE {PREPROCESSING_CTES}, {MESSAGES_CTE},
examples AS (SELECT 0 AS fit, {NARROW_TERMS} AS terms, price FROM modelled),
{LEAST_SQUARES_CTES},
filled_messages AS (
    SELECT * REPLACE (coalesce(year, (SELECT fill_year FROM fills)) AS year,
                      coalesce(mileage, (SELECT fill_mileage FROM fills)) AS mileage)
    FROM messages
)
SELECT message_id, listing_id,
       CASE WHEN prediction IS NOT NULL THEN 'scored' WHEN {HAS_CATEGORICAL_VALUES} THEN 'unseen_level' ELSE 'missing_level' END
           AS status,
       prediction
FROM {build_prediction_sql(f"SELECT *, 0 AS fit, {NARROW_TERMS} AS terms FROM filled_messages")}
"""
