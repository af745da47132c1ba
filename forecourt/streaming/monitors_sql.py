"""DuckDB reference queries for the final output of the streams in ``monitors``."""

from forecourt.plans.adverts_sql import (
    ADVERT_COLUMNS,
    PREPROCESSING_CTES,
    union_all_sql,
)
from forecourt.plans.appraisals_sql import ERRORS_SUBQUERY
from forecourt.plans.feed_sql import MESSAGES_CTE

DAILY_MISSING_CELLS = f"WITH {MESSAGES_CTE}\n" + union_all_sql(
    ADVERT_COLUMNS,
    """SELECT received_at::DATE AS received_day, '{0}' AS column_name, count(*) AS n_messages,
              count(*) FILTER ({missing}) AS n_missing
       FROM messages GROUP BY received_day""",
)

WEEKLY_MEAN_PRICES = f"""
WITH {PREPROCESSING_CTES}, {MESSAGES_CTE}
SELECT date_trunc('week', sent_at)::DATE AS week_start, coalesce(year, fill_year) AS year, transmission,
       count(*) AS n_messages, avg(price) AS mean_price
FROM (SELECT *, (SELECT fill_year FROM fills) AS fill_year FROM messages)
WHERE sent_at IS NOT NULL AND price IS NOT NULL GROUP BY ALL
"""

DAILY_APPRAISAL_ERRORS = f"""
SELECT appraised_at::DATE AS appraised_day, appraiser, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae, avg(abs(per_error)) AS mean_abs_pct
FROM {ERRORS_SUBQUERY} WHERE error IS NOT NULL AND appraised_at IS NOT NULL GROUP BY ALL
"""
