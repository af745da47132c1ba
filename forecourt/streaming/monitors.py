"""Monitoring metrics for the feed and valuation services, over deduplicated messages and estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, to_date, trunc, try_divide

from forecourt.functions.columns import explode_metrics
from forecourt.functions.errors import percent_error
from forecourt.functions.missing import is_missing
from forecourt.operators.cleaning import MeanFill, drop_missing
from forecourt.plans.adverts import LABEL
from forecourt.plans.appraisals import is_evaluable
from forecourt.sources.tables import ADVERT_SCHEMA, APPRAISALS, LISTING_FEED, LISTINGS
from forecourt.storage import new_persistent_path, load_or_compute_json
from forecourt.streaming.runner import deduplicate_stream, maintain_running_totals


def stream_missing_counts(
    spark: SparkSession,
    source: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    table: str = "daily_missing_cells",
) -> DataFrame:
    """Maintain missing-value counts per listing column and day received in the catalog ``table``."""
    missing_flags = LISTING_FEED.stream(spark, source, files_per_batch).select(
        "message_id",
        to_date("received_at").alias("received_day"),
        *(is_missing(field).alias(field.name) for field in ADVERT_SCHEMA),
    )
    unpivoted_flags = explode_metrics(
        {name: {"missing": col(name)} for name in ADVERT_SCHEMA.names}
    )
    return maintain_running_totals(
        deduplicate_stream(missing_flags).select("received_day", unpivoted_flags),
        work_dir or new_persistent_path(spark, "missing-cells"),
        table,
        keys=["received_day", "column_name"],
        sums={"n_messages": count("*"), "n_missing": count_if("missing")},
    )


def stream_mean_price(
    spark: SparkSession,
    source: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    table: str = "weekly_mean_prices",
) -> DataFrame:
    """Maintain the mean price by week sent, year and transmission in the catalog ``table``.

    Weeks start on Monday. Missing years are imputed with the listings table's mean year as of the first run.
    """
    work_dir = work_dir or new_persistent_path(spark, "mean-prices")
    listings = LISTINGS.read(spark, source)
    fill_values = load_or_compute_json(
        spark, f"{work_dir}/fill.json", lambda: MeanFill.fit(listings, ["year"]).values
    )
    feed = drop_missing(
        LISTING_FEED.stream(spark, source, files_per_batch), ["sent_at", LABEL]
    )
    messages = (
        MeanFill(fill_values)
        .apply(feed)
        .withColumn("week_start", trunc(to_date("sent_at"), "week"))
    )
    keys = ["week_start", "year", "transmission"]
    weekly_prices = maintain_running_totals(
        deduplicate_stream(messages.select("message_id", *keys, LABEL)),
        work_dir,
        table,
        keys,
        sums={"n_messages": count("*"), "price_sum": F.sum(col(LABEL).cast("double"))},
        derive=lambda totals: totals.withColumn(
            "mean_price", col("price_sum") / col("n_messages")
        ),
    )
    return weekly_prices.drop("price_sum")


def stream_error_metrics(
    spark: SparkSession,
    source: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    table: str = "daily_appraisal_errors",
) -> DataFrame:
    """Maintain error metrics per valuation service and appraisal day in the catalog ``table``."""
    keys = ["appraised_day", "appraiser"]
    appraisals = (
        APPRAISALS.stream(spark, source, files_per_batch)
        .filter(is_evaluable() & col("appraised_at").isNotNull())
        .withColumn("appraised_day", to_date("appraised_at"))
    )
    error = col("estimate") - col(LABEL)
    abs_pct_error = F.abs(percent_error(LABEL, "estimate"))
    metrics = {
        "rmse": sqrt(col("squared_sum") / col("n_rows")),
        "mae": col("absolute_sum") / col("n_rows"),
        "mean_abs_pct": try_divide("percent_sum", "n_percent"),
    }
    daily_metrics = maintain_running_totals(
        deduplicate_stream(appraisals.select("appraisal_id", *keys, LABEL, "estimate")),
        work_dir or new_persistent_path(spark, "appraisal-errors"),
        table,
        keys,
        sums={
            "n_rows": count("*"),
            "squared_sum": F.sum(error * error),
            "absolute_sum": F.sum(F.abs(error)),
            "n_percent": count(abs_pct_error),
            "percent_sum": F.sum(abs_pct_error),
        },
        derive=lambda totals: totals.withColumns(metrics),
    )
    return daily_metrics.select(*keys, "n_rows", *metrics)
