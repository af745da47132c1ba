"""DuckDB SQL for the jobs in ``inspection`` whose results are exact."""

from forecourt.plans.adverts_sql import ADVERT_COLUMNS, union_all_sql, missing

DECLARED_COLUMNS = union_all_sql(
    ["listings", "listing_uploads", "listing_feed"],
    """
SELECT '{0}' AS table_name, column_name, ordinal_position::INT AS ordinal,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS nullable, has_nulls
FROM information_schema.columns
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) < count(*) FROM {0}) ON COLUMNS(*) INTO NAME column_name VALUE has_nulls)
    USING (column_name)
WHERE table_name = '{0}'
""",
)

PREVIEW_ROWS = "SELECT * FROM listings ORDER BY listing_id LIMIT 5"

TOP_PRICED_LISTINGS = """
SELECT listing_id, (row_number() OVER (ORDER BY price DESC NULLS LAST, listing_id))::INT AS place, * EXCLUDE listing_id
FROM listings QUALIFY place <= 10
"""

MISSING_FLAGS = f"""
SELECT listing_id,
       {", ".join(f"{missing(name)} AS {name}_missing" for name in ADVERT_COLUMNS)},
       {" + ".join(f"{name}_missing::INT" for name in ADVERT_COLUMNS)} AS n_missing
FROM listings
"""

MILEAGE_COUNTS = "SELECT mileage, count(*) AS n_listings FROM listings GROUP BY mileage"
