"""DuckDB SQL fragments for shared listing preprocessing and least-squares regression."""

ADVERT_COLUMNS = [
    "model",
    "year",
    "price",
    "transmission",
    "mileage",
    "fuel_type",
    "engine_size",
]

IS_TRAINING = "(('0x' || substr(md5('12345:' || listing_id), 1, 8))::BIGINT % 100 < 75)"
FOLD = "(('0x' || substr(md5('fold:' || listing_id), 1, 8))::BIGINT % 5)::INT"
HAS_CATEGORICAL_VALUES = "fuel_type <> '' AND transmission <> ''"


def missing(column: str) -> str:
    """Build a predicate that checks for missing values in a column of any type."""
    return f"coalesce({column}::VARCHAR = '' OR lower(trim({column}::VARCHAR, ' ')) = 'nan', true)"


def union_all_sql(names, template: str) -> str:
    """Render ``template`` with each name substituted for ``{0}`` and combine the queries with UNION ALL."""
    return "\nUNION ALL ".join(
        template.format(name, missing=missing(name)) for name in names
    )


def build_preprocessing_ctes(training_table: str = "listings") -> str:
    """Build the ``fills``, ``filled``, ``encodable`` and ``modelled`` CTEs."""
    return f"""
fills AS (
    SELECT coalesce(trunc(avg(year)), 0)::INT AS fill_year, coalesce(trunc(avg(mileage)), 0)::INT AS fill_mileage
    FROM {training_table}
),
filled AS (
    SELECT * REPLACE (coalesce(year, (SELECT fill_year FROM fills)) AS year,
                      coalesce(mileage, (SELECT fill_mileage FROM fills)) AS mileage)
    FROM listings
),
encodable AS (SELECT * FROM filled WHERE {HAS_CATEGORICAL_VALUES}),
modelled AS (SELECT * FROM encodable WHERE price IS NOT NULL)"""


PREPROCESSING_CTES = build_preprocessing_ctes()

FILLED_LISTINGS = f"WITH {PREPROCESSING_CTES} SELECT * FROM filled"

INDEXED_COLUMNS = ["fuel_type", "transmission", "year", "mileage"]
LEVEL_CTES = f"""
cells AS ({union_all_sql(INDEXED_COLUMNS, "SELECT *, '{0}' AS column_name, {0}::VARCHAR AS level FROM encodable")}),
levels AS (
    SELECT column_name, level, count(*) AS n_listings,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level) - 1)::INT AS level_index,
           (count(*) OVER (PARTITION BY column_name) - 1)::INT AS n_slots
    FROM cells GROUP BY column_name, level
)"""

# Sparse feature terms for a listing. Year is centred on 2020 to keep the normal equations well conditioned.
NUMERIC_TERMS = "[{term: 'intercept', x: 1.0::DOUBLE}, {term: 'year', x: year - 2020.0}, {term: 'mileage', x: mileage}]"
NARROW_TERMS = (
    NUMERIC_TERMS
    + " || [{term: 'fuel_type=' || fuel_type, x: 1.0}, {term: 'transmission=' || transmission, x: 1.0}]"
)

# Solves the normal equations for each ``fit`` in ``examples (fit, terms, price)`` by Gauss-Jordan
# elimination, producing ``coefficients (fit, term, coefficient)``. Terms are processed by descending
# frequency. A term that is collinear with earlier terms is skipped and gets a coefficient of 0.
LEAST_SQUARES_CTES = """
numbered_terms AS (
    SELECT fit, entry.term, row_number() OVER (
        PARTITION BY fit ORDER BY count(*) DESC, entry.term <> 'intercept', entry.term
    ) AS position
    FROM examples, unnest(terms) AS entries(entry) GROUP BY fit, entry.term
),
products AS (
    SELECT fit, a.term AS row_term, b.term AS column_term, fsum(a.x * b.x) AS entry
    FROM (SELECT fit, a, unnest(terms || [{term: 'price', x: price}]) AS b
          FROM (SELECT *, unnest(terms) AS a FROM examples))
    GROUP BY ALL
),
equations AS MATERIALIZED (
    SELECT r.fit, r.position AS i, c.position AS j, coalesce(p.entry, 0) AS entry
    FROM numbered_terms r
    JOIN (FROM numbered_terms UNION SELECT fit, 'price', 0 FROM numbered_terms) c USING (fit)
    LEFT JOIN products p ON p.fit = r.fit AND p.row_term = r.term AND p.column_term = c.term
),
elimination(fit, step, i, j, entry, original) AS (
    SELECT fit, 0::BIGINT, i, j, entry, entry FROM equations
    UNION ALL
    SELECT e.fit, e.step + 1, e.i, e.j,
           CASE WHEN p.entry <= 1e-11 * p.original THEN if(e.i = p.i, 0, e.entry)
                WHEN e.i = p.i THEN e.entry / p.entry
                ELSE e.entry - c.entry * r.entry / p.entry END,
           e.original
    FROM elimination e
    JOIN elimination p ON p.fit = e.fit AND p.i = e.step + 1 AND p.j = e.step + 1
    JOIN elimination r ON r.fit = e.fit AND r.i = e.step + 1 AND r.j = e.j
    JOIN elimination c ON c.fit = e.fit AND c.i = e.i AND c.j = e.step + 1
),
coefficients AS MATERIALIZED (
    SELECT fit, term, arg_max(entry, step) AS coefficient
    FROM elimination JOIN numbered_terms USING (fit) WHERE i = position AND j = 0 GROUP BY ALL
)"""


def build_prediction_sql(input_query: str) -> str:
    """Build a subquery that adds ``prediction`` to rows with ``fit`` and ``terms``. Unseen terms yield null."""
    return f"""(
    SELECT cases.*, list_reduce([entry.x * weights[entry.term] FOR entry IN terms], lambda a, b: a + b) AS prediction
    FROM ({input_query}) cases
    LEFT JOIN (SELECT fit, map(list(term), list(coefficient)) AS weights FROM coefficients GROUP BY fit) USING (fit)
)"""


def build_grouped_regression_sql(
    training_table: str, group_col: str, condition: str
) -> str:
    """Build a per-group regression of price on year and mileage, fitted where ``n`` and ``r2`` meet ``condition``."""
    return f"""(
    SELECT {group_col}, n,
           if(yy > 0 AND mm > 0 AND {condition}, (yp * mm - mp * ym) / (yy * mm - ym * ym), NULL) AS coef_year,
           (mp - coef_year * ym) / mm AS coef_mileage,
           p - coef_year * y - coef_mileage * m AS intercept
    FROM (SELECT {group_col}, count(*) AS n, avg(year) AS y, avg(mileage) AS m, avg(price) AS p,
                 var_pop(year) AS yy, var_pop(mileage) AS mm, covar_pop(year, mileage) AS ym,
                 covar_pop(year, price) AS yp, covar_pop(mileage, price) AS mp, ym * ym / (yy * mm) AS r2
          FROM {training_table} GROUP BY {group_col})
)"""
