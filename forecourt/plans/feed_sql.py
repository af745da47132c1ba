"""DuckDB SQL for the jobs in ``feed`` that do not train a random forest."""

from forecourt.plans.adverts_sql import (
    INDEXED_COLUMNS,
    LEVEL_CTES,
    PREPROCESSING_CTES,
    union_all_sql,
)
from forecourt.plans.cleansing_sql import NUMERIC_COLUMNS

MESSAGES_CTE = "messages AS (SELECT DISTINCT * FROM listing_feed)"

INDEX_ROUND_TRIP = f"""
WITH {PREPROCESSING_CTES}, {LEVEL_CTES}, {MESSAGES_CTE}
SELECT message_id, fuel.level_index AS fuel_type_index, gearbox.level_index AS transmission_index,
       fuel_type, transmission
FROM messages
JOIN levels fuel ON fuel.column_name = 'fuel_type' AND fuel.level = fuel_type
JOIN levels gearbox ON gearbox.column_name = 'transmission' AND gearbox.level = transmission
"""

UNSEEN_LEVELS = f"""
WITH {PREPROCESSING_CTES}, {LEVEL_CTES}, {MESSAGES_CTE}
SELECT column_name, level, count(*) AS n_messages, count(DISTINCT listing_id) AS n_listings
FROM ({union_all_sql(INDEXED_COLUMNS, "SELECT listing_id, '{0}' AS column_name, {0}::VARCHAR AS level FROM messages")})
ANTI JOIN levels USING (column_name, level)
WHERE level <> '' GROUP BY ALL
"""

FEED_PROFILE_SHIFT = f"WITH {MESSAGES_CTE}\n" + union_all_sql(
    NUMERIC_COLUMNS,
    """SELECT '{0}' AS column_name,
              avg((value IS NULL)::INT) FILTER (base) AS base_gap_share,
              avg((value IS NULL)::INT) FILTER (NOT base) AS feed_gap_share,
              avg(value) FILTER (base) AS base_mean, avg(value) FILTER (NOT base) AS feed_mean,
              stddev_samp(value) FILTER (base) AS base_stddev, stddev_samp(value) FILTER (NOT base) AS feed_stddev,
              (feed_mean - base_mean) / nullif(base_stddev, 0) AS shift
       FROM (SELECT base, if(isfinite(raw), raw, NULL) AS value
             FROM (SELECT true AS base, {0}::DOUBLE AS raw FROM listings UNION ALL SELECT false, {0} FROM messages))""",
)
