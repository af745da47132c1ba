"""DuckDB reference query for the job in ``explanations`` that has a closed-form solution."""

from forecourt.plans.adverts_sql import (
    LEAST_SQUARES_CTES,
    NARROW_TERMS,
    PREPROCESSING_CTES,
)

LEAST_SQUARES_COEFFICIENTS = f"""
WITH RECURSIVE {PREPROCESSING_CTES},
examples AS (SELECT 0 AS fit, {NARROW_TERMS} AS terms, price FROM modelled),
{LEAST_SQUARES_CTES},
per_year AS (SELECT coefficient FROM coefficients WHERE term = 'year')
SELECT term,
       coalesce(coefficient - if(term = 'intercept', 2020 * (FROM per_year), 0), 0) AS coefficient,
       (SELECT count(*) FROM modelled) AS n_rows
FROM coefficients JOIN numbered_terms USING (fit, term)
FULL JOIN unnest(['intercept', 'year', 'mileage']) always(term) USING (term)
QUALIFY term NOT LIKE '%=%' OR position < max(position) OVER (PARTITION BY split_part(term, '=', 1))
"""
