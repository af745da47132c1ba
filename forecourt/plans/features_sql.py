"""DuckDB SQL for the jobs in ``features``."""

from forecourt.plans.adverts_sql import (
    FOLD,
    IS_TRAINING,
    INDEXED_COLUMNS,
    LEVEL_CTES,
    PREPROCESSING_CTES,
    union_all_sql,
)


def build_feature_slots_sql(indexed_columns: list[str]) -> str:
    """Build a query for the non-zero slots of a vector of year, mileage and one-hot encoded ``indexed_columns``."""
    return f"""
WITH {PREPROCESSING_CTES}, {LEVEL_CTES},
blocks AS (
    SELECT column_name,
           2 + sum(n_slots) OVER (ORDER BY list_position({indexed_columns}, column_name)) - n_slots AS first_slot,
           2 + sum(n_slots) OVER () AS size
    FROM (SELECT DISTINCT column_name, n_slots FROM levels WHERE column_name IN {indexed_columns})
)
SELECT listing_id, slot::INT AS slot, slot_value, (SELECT max(size)::INT FROM blocks) AS vector_size
FROM (SELECT listing_id, 0 AS slot, year::DOUBLE AS slot_value FROM encodable
      UNION ALL SELECT listing_id, 1, mileage FROM encodable
      UNION ALL SELECT listing_id, first_slot + level_index, 1
                FROM cells JOIN levels USING (column_name, level) JOIN blocks USING (column_name)
                WHERE level_index < n_slots)
WHERE slot_value <> 0
"""


STRING_INDEX = f"WITH {PREPROCESSING_CTES}, {LEVEL_CTES} SELECT column_name, level, level_index, n_listings FROM levels"

ONE_HOT_ENCODE = f"""
WITH {PREPROCESSING_CTES}, {LEVEL_CTES}
SELECT listing_id, column_name, n_slots AS vector_size, nullif(level_index, n_slots) AS hot_slot
FROM cells JOIN levels USING (column_name, level) WHERE column_name IN ('fuel_type', 'transmission')
"""

NARROW_FEATURES = build_feature_slots_sql(INDEXED_COLUMNS[:2])

WIDE_FEATURES = build_feature_slots_sql(INDEXED_COLUMNS)

TRAINING_TABLES = f"""
WITH {PREPROCESSING_CTES},
stacked AS ({union_all_sql(INDEXED_COLUMNS[:2], "SELECT '{0}' AS name, {0} AS level FROM modelled")}),
ranked AS (
    SELECT name, level, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, level) AS place,
           count(*) OVER (PARTITION BY name) AS n_levels
    FROM stacked GROUP BY name, level
),
vectors AS (SELECT name, level, [(slot = place)::DOUBLE FOR slot IN range(1, n_levels)] AS slots FROM ranked)
SELECT listing_id, if({IS_TRAINING}, 'train', 'test') AS subset, fuel_type, transmission, year, mileage, price,
       [year::DOUBLE, mileage::DOUBLE] || fuels.slots || gears.slots AS features
FROM modelled
JOIN vectors fuels ON fuels.name = 'fuel_type' AND fuels.level = fuel_type
JOIN vectors gears ON gears.name = 'transmission' AND gears.level = transmission
"""

STANDARD_SCALE = f"""
WITH {PREPROCESSING_CTES}
SELECT listing_id,
       coalesce(year / nullif(stddev_samp(year) OVER (), 0), 0) AS year_scaled,
       coalesce(mileage / nullif(stddev_samp(mileage) OVER (), 0), 0) AS mileage_scaled,
       coalesce((year - avg(year) OVER ()) / nullif(stddev_samp(year) OVER (), 0), 0) AS year_z,
       coalesce((mileage - avg(mileage) OVER ()) / nullif(stddev_samp(mileage) OVER (), 0), 0) AS mileage_z
FROM filled
"""

VECTOR_INDEX = f"""
WITH {PREPROCESSING_CTES},
stacked AS ({
    union_all_sql(
        ["year", "mileage", "engine_size"],
        "SELECT listing_id, '{0}' AS name, {0}::DOUBLE AS value FROM filled WHERE isfinite(engine_size)",
    )
}),
numbered AS (
    SELECT listing_id, name, count(DISTINCT value) OVER (PARTITION BY name) <= 20 AS categorical,
           if(categorical, dense_rank() OVER (PARTITION BY name ORDER BY value <> 0, value) - 1, value) AS out
    FROM stacked
)
SELECT listing_id, max(out) FILTER (name = 'year') AS year_out, max(out) FILTER (name = 'mileage') AS mileage_out,
       max(out) FILTER (name = 'engine_size') AS engine_size_out, (count(*) FILTER (categorical))::INT AS n_categorical
FROM numbered GROUP BY listing_id
"""

TRAIN_TEST_SPLIT = f"""
SELECT listing_id, if({IS_TRAINING}, 'train', 'test') AS subset, if({IS_TRAINING}, {FOLD}, NULL) AS fold FROM listings
"""
