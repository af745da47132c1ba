"""DuckDB reference queries for the jobs in ``cleansing``."""

from forecourt.plans.adverts_sql import (
    ADVERT_COLUMNS,
    PREPROCESSING_CTES,
    union_all_sql,
    missing,
)

NUMERIC_COLUMNS = ["year", "price", "mileage", "engine_size"]
NUMBER_PATTERN = r"'^ *(([+-]?[0-9]+)(\.[0-9]+)?) *$'"

TYPED_UPLOADS = f"""
SELECT * REPLACE (try_cast(regexp_extract(year, {NUMBER_PATTERN}, 2) AS INT) AS year,
                  try_cast(regexp_extract(price, {NUMBER_PATTERN}, 2) AS INT) AS price,
                  try_cast(regexp_extract(mileage, {NUMBER_PATTERN}, 2) AS INT) AS mileage,
                  try_cast(regexp_extract(engine_size, {NUMBER_PATTERN}, 1) AS FLOAT) AS engine_size)
FROM listing_uploads
"""

CLEAN_LISTINGS = f"""
SELECT * REPLACE (coalesce(year, trunc(avg(year) OVER ()), 0)::INT AS year,
                  coalesce(mileage, trunc(avg(mileage) OVER ()), 0)::INT AS mileage)
FROM ({TYPED_UPLOADS})
"""

CAST_FAILURES = f"""
SELECT column_name, raw_value, count(*) AS n_rows
FROM ({union_all_sql(NUMERIC_COLUMNS, "SELECT '{0}' AS column_name, {0} AS raw_value FROM listing_uploads")})
WHERE raw_value <> '' AND if(column_name = 'engine_size',
                             NOT regexp_matches(raw_value, {NUMBER_PATTERN}),
                             try_cast(regexp_extract(raw_value, {NUMBER_PATTERN}, 2) AS INT) IS NULL)
GROUP BY ALL
"""

MISSING_COUNTS = f"WITH {PREPROCESSING_CTES}\n" + union_all_sql(
    ADVERT_COLUMNS,
    """SELECT '{0}' AS column_name, count(*) AS n_rows, count(*) FILTER ({missing}) AS missing_before,
              (SELECT count(*) FROM filled WHERE {missing}) AS missing_after
       FROM listings""",
)

COLUMN_MEANS = union_all_sql(
    NUMERIC_COLUMNS,
    """SELECT '{0}' AS column_name, count(*) AS n_values, coalesce(avg({0}), 0) AS mean,
              if('{0}' = 'engine_size', mean, trunc(mean)) AS fill_value
       FROM listings WHERE isfinite({0}::DOUBLE)""",
)

DROP_MISSING = (
    f"SELECT * FROM listings WHERE NOT ({' OR '.join(map(missing, ADVERT_COLUMNS))})"
)
