"""The figures that a job reports beside its result, such as tuning scores and missing cells.

Every report is stored as a JSON file in the warehouse, where ``stored_reports`` finds it, and is
written to the ``forecourt.reports`` logger. ``capture_reports`` hands reports to a caller as data.
"""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import create_local_df
from forecourt.storage import exists, get_warehouse_folder, write_json

REPORT_SCHEMA = "made_at timestamp, title string, figures string"

logger = logging.getLogger("forecourt.reports")

_report_captures: dict[int, dict[str, object]] = {}


def publish_report(title: str, payload: object) -> None:
    """Publish a JSON-serializable ``payload`` under ``title``."""
    spark = SparkSession.active()
    payload_json = json.dumps(payload)
    record = {
        "made_at": datetime.now(UTC).isoformat(),
        "title": title,
        "figures": payload_json,
    }
    write_json(spark, f"{_get_reports_folder(spark)}/{uuid.uuid4().hex}.json", record)
    logger.info("%s: %s", title, payload_json)
    for captured in list(_report_captures.values()):
        captured[title] = payload


def read_reports(spark: SparkSession, application_id: str | None = None) -> DataFrame:
    """Read the reports of a Spark application (the current one by default). ``figures`` holds the JSON payload."""
    folder = _get_reports_folder(spark, application_id)
    if not exists(spark, folder):
        return create_local_df(spark, [], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).json(folder, pathGlobFilter="*.json")


@contextmanager
def capture_reports() -> Iterator[dict[str, object]]:
    """Collect the reports published during the block into a dictionary keyed by title."""
    captured: dict[str, object] = {}
    _report_captures[id(captured)] = captured
    try:
        yield captured
    finally:
        del _report_captures[id(captured)]


def _get_reports_folder(spark: SparkSession, application_id: str | None = None) -> str:
    return f"{get_warehouse_folder(spark)}/reports/{application_id or spark.sparkContext.applicationId}"
