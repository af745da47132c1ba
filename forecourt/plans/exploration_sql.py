"""DuckDB SQL for the jobs in ``exploration``."""

from forecourt.plans.adverts_sql import LEVEL_CTES, PREPROCESSING_CTES, union_all_sql
from forecourt.plans.cleansing_sql import CLEAN_LISTINGS, NUMERIC_COLUMNS

MEASURE_COLUMNS = ["year", "mileage", "price"]


def build_correlation_sql(x: str, y: str) -> str:
    """Build a SQL expression for the Pearson correlation, which is null if either column is constant."""
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL)"


MEAN_PRICE_BY_YEAR_TRANSMISSION = f"""
SELECT year, transmission, count(*) AS n_listings, avg(price) AS mean_price FROM ({CLEAN_LISTINGS}) GROUP BY ALL
"""

EXPLORE_LISTINGS = f"""
WITH {PREPROCESSING_CTES}
SELECT CASE WHEN grouping(year) = 1 THEN 'fuel'
            WHEN grouping(transmission) = 0 THEN 'year_transmission'
            WHEN grouping(fuel_type) = 0 THEN 'year_fuel'
            WHEN grouping(engine_size) = 0 THEN 'year_engine'
            ELSE 'year' END AS chart,
       year, transmission, fuel_type, engine_size, count(*) AS n_listings, avg(price) AS mean_price
FROM (SELECT * REPLACE (if(isnan(engine_size), NULL, engine_size) AS engine_size) FROM filled)
GROUP BY GROUPING SETS ((year, transmission), (year, fuel_type), (year, engine_size), (year), (fuel_type))
"""

FILTER_RECENT_LISTINGS = f"WITH {PREPROCESSING_CTES} SELECT listing_id, year, fuel_type, price FROM filled WHERE year >= 2012"

SORT_LISTINGS = f"""
WITH {PREPROCESSING_CTES}
SELECT listing_id, year, mileage, price,
       row_number() OVER (ORDER BY year, listing_id) AS year_place,
       row_number() OVER (ORDER BY mileage, listing_id) AS mileage_place
FROM filled
"""

DESCRIBE_COLUMNS = f"WITH {PREPROCESSING_CTES}\n" + union_all_sql(
    ["mileage", "price"],
    """SELECT '{0}' AS column_name, count({0}) AS n_values, avg({0}) AS mean, stddev_samp({0}) AS stddev,
              min({0}) AS min_value, max({0}) AS max_value
       FROM filled""",
)

EXACT_MEDIANS = f"WITH {PREPROCESSING_CTES}\n" + union_all_sql(
    MEASURE_COLUMNS,
    "SELECT '{0}' AS column_name, count({0}) AS n_values, median({0}::DOUBLE) AS median FROM filled",
)

COLUMN_SKEWNESS = f"WITH {PREPROCESSING_CTES}\n" + union_all_sql(
    MEASURE_COLUMNS,
    """SELECT '{0}' AS column_name, count(deviation) AS n_values,
              avg(deviation ** 3) / nullif(avg(deviation ** 2), 0) ** 1.5 AS skewness
       FROM (SELECT {0} - avg({0}) OVER () AS deviation FROM filled)""",
)

HISTOGRAMS = f"""
WITH {PREPROCESSING_CTES},
binned AS (
    SELECT column_name, floor(value / width)::BIGINT * width AS bin_start, bin_start + width AS bin_end
    FROM ({union_all_sql(MEASURE_COLUMNS, "SELECT '{0}' AS column_name, {0} AS value FROM filled WHERE {0} IS NOT NULL")})
    JOIN (VALUES ('year', 1), ('mileage', 5000), ('price', 1000)) widths(column_name, width) USING (column_name)
)
SELECT *, count(*) AS n_listings, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM binned GROUP BY column_name, bin_start, bin_end
"""

SCATTER_SERIES = f"""
WITH {PREPROCESSING_CTES}
SELECT *, count(*) AS n_listings
FROM (SELECT 'year_price' AS plot, year AS x, price AS y FROM filled
      UNION ALL SELECT 'year_mileage', year, mileage FROM filled
      UNION ALL SELECT 'mileage_price', mileage, price FROM filled)
WHERE y IS NOT NULL GROUP BY ALL
"""

SCATTER_DENSITY = f"""
WITH {PREPROCESSING_CTES},
offsets AS (
    SELECT mileage, price, mileage::BIGINT - min(mileage) OVER () AS x, price::BIGINT - min(price) OVER () AS y
    FROM filled WHERE price IS NOT NULL
)
SELECT mileage_cell, price_cell, count(*) AS n_listings, avg(mileage) AS mean_mileage, avg(price) AS mean_price
FROM (SELECT *, (100 * x // (max(x) OVER () + 1))::INT AS mileage_cell,
                (100 * y // (max(y) OVER () + 1))::INT AS price_cell
      FROM offsets)
GROUP BY ALL
"""

CORRELATION_MATRIX = f"WITH {PREPROCESSING_CTES}\n" + "\nUNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows, {build_correlation_sql(a, b)} AS r
        FROM filled WHERE price IS NOT NULL AND isfinite(engine_size)"""
    for a in NUMERIC_COLUMNS
    for b in NUMERIC_COLUMNS
)

PRICE_CORRELATIONS = f"""
WITH {PREPROCESSING_CTES}, {LEVEL_CTES},
points AS (
    SELECT column_name || '_index' AS variable, level_index AS x, price
    FROM cells JOIN levels USING (column_name, level)
    UNION ALL SELECT 'year', year, price FROM encodable
    UNION ALL SELECT 'mileage', mileage, price FROM encodable
)
SELECT variable, count(price) AS n_rows, {build_correlation_sql("x", "price")} AS r
FROM unnest(['fuel_type_index', 'transmission_index', 'year_index', 'mileage_index', 'year', 'mileage']) v(variable)
LEFT JOIN (FROM points WHERE price IS NOT NULL) USING (variable)
GROUP BY variable
"""
