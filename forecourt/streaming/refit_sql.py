"""DuckDB reference query for the final output of the stream in ``refit``."""

from forecourt.plans.adverts_sql import build_grouped_regression_sql
from forecourt.plans.feed_sql import MESSAGES_CTE

DAILY_PRICE_MODELS = f"""
WITH {MESSAGES_CTE},
observations AS (
    FROM (SELECT NULL::DATE AS day, year, mileage, price FROM listings
          UNION ALL SELECT received_at::DATE, year, mileage, price FROM messages)
    WHERE year IS NOT NULL AND mileage IS NOT NULL AND price IS NOT NULL
),
to_date AS (
    FROM (SELECT DISTINCT day AS received_day FROM observations WHERE day IS NOT NULL)
    JOIN observations ON coalesce(day, '-infinity') <= received_day
)
SELECT received_day, n AS n_rows, intercept, coef_year, coef_mileage,
       sqrt(avg((intercept + coef_year * year + coef_mileage * mileage - price) ** 2)) AS rmse
FROM to_date JOIN {build_grouped_regression_sql("to_date", "received_day", "r2 < 1 - 1e-12")} USING (received_day)
GROUP BY received_day, n, intercept, coef_year, coef_mileage
"""
