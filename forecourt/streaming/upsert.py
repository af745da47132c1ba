"""Streaming upserts of new and updated listings into a merge-on-read copy of the listings table.

Updates are spread across all ids, so merging every small batch would cost a full table rewrite.
Each batch is therefore first written to a change table, which is immediately visible to readers.
Once pending changes reach ``MERGE_AT_SHARE`` of the base table they are compacted into it, rewriting
only the affected buckets (ranges of consecutive ids). Whenever the table has doubled in size,
compaction rewrites all of it with a new bucket layout.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from forecourt.plans.adverts import KEY, VERSION_COLUMNS, get_latest_versions
from forecourt.reporting import publish_report
from forecourt.sources.catalog import release_name
from forecourt.sources.stepwise import CopyOnWriteTable
from forecourt.sources.tables import LISTING_FEED, LISTINGS
from forecourt.storage import new_persistent_path, list_paths, load_or_compute_json
from forecourt.streaming.runner import process_available_batches

MERGE_AT_SHARE = 0.05
MIN_ROWS_PER_BUCKET = 250_000
MAX_INITIAL_BUCKETS = 1024
REBUCKET_GROWTH_FACTOR = 2

COLUMNS = [*LISTINGS.schema.names, *VERSION_COLUMNS]

# Keep base rows that have no newer change, plus the latest changes that have no equal or newer base row.
MERGE_CHANGES_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY sent_at DESC, message_id DESC) AS place
        FROM {changes}
    ) WHERE place = 1
)
SELECT {columns} FROM {stored} old ANTI JOIN latest new
    ON old.listing_id = new.listing_id AND (old.sent_at, old.message_id) < (new.sent_at, new.message_id)
UNION ALL
SELECT {columns} FROM latest new ANTI JOIN (SELECT * FROM {stored} WHERE message_id IS NOT NULL) old
    ON old.listing_id = new.listing_id AND (old.sent_at, old.message_id) >= (new.sent_at, new.message_id)
""".replace("{columns}", ", ".join(COLUMNS))


def stream_upsert_listings(
    spark: SparkSession,
    source: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    table: str = "current_listings",
) -> DataFrame:
    """Upsert the latest message per listing into the catalog ``table`` and return all current listings.

    A message replaces the whole row unless the stored version was sent later. The upsert is therefore
    idempotent and order-independent, so the stream is stateless.
    """
    work_dir = work_dir or new_persistent_path(spark, "upsert")
    target = CurrentListings(LISTINGS.read(spark, source), table, work_dir)
    process_available_batches(
        LISTING_FEED.stream(spark, source, files_per_batch), work_dir, target.upsert
    )
    target.publish()
    return target.read().drop("sent_at")


class CurrentListings:
    """A merge-on-read table: a base table initialised from ``listings``, plus pending changes.

    Each bucket layout of the base table has its own folder and catalog table, named after its first step.
    """

    def __init__(self, listings: DataFrame, name: str, folder: str):
        self.spark = listings.sparkSession
        self.name = name
        self.folder = folder
        null_version = {
            col_name: lit(None).cast(LISTING_FEED.schema[col_name].dataType)
            for col_name in VERSION_COLUMNS
        }
        initial_df = listings.withColumns(null_version)
        self._schema = initial_df.schema
        self._retired = []
        step_paths = list_paths(self.spark, f"{folder}/stored/from-*/step=*")
        self._lay_out(
            max(
                (int(re.findall(r"from-(\d+)", path)[-1]) for path in step_paths),
                default=0,
            ),
            initial_df,
        )
        self._start_collecting()

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes unless written before a restart, and compact if enough are pending."""
        step = batch_id + 1
        if self.stored.last_step() < step:
            if self.changes.last_step() < step:
                self.changes.write(step, _select_latest_versions(batch_df), bucket=step)
            pending_changes = self.changes.read()
            changes_per_bucket = dict(
                pending_changes.groupBy(self._bucket).count().collect()
            )
            if (
                changes_per_bucket
                and sum(changes_per_bucket.values()) >= MERGE_AT_SHARE * self._n_rows
            ):
                if self._n_rows + sum(changes_per_bucket.values()) >= self._restripe_at:
                    self._retired.append(self.stored)
                    self._lay_out(step, self.read())
                else:
                    # A single shuffle co-locates each listing's versions and keeps the file count per bucket low.
                    versions = (
                        self.stored.read(changes_per_bucket)
                        .union(pending_changes)
                        .repartitionByRange(KEY)
                    )
                    self.stored.write(
                        step, _select_latest_versions(versions), self._bucket
                    )
                self._retired.append(self.changes)
                self._start_collecting()
        self.publish()

    def read(self) -> DataFrame:
        """Return the current version of every listing."""
        if self.changes.last_step() < 0:
            return self.stored.read()
        return self.spark.sql(
            MERGE_CHANGES_SQL, stored=self.stored.read(), changes=self.changes.read()
        )

    def publish(self) -> None:
        """Publish the current listings as a catalog view over the base and change tables."""
        self.stored.publish()
        query = f"SELECT {', '.join(COLUMNS)} FROM {self.stored.name}"
        if self.changes.last_step() >= 0:
            self.changes.publish()
            query = MERGE_CHANGES_SQL.format(
                stored=self.stored.name, changes=self.changes.name
            )
        ddl_command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(f"{ddl_command} VIEW {self.name} AS {query}")
        while self._retired:
            table = self._retired.pop()
            release_name(self.spark, table.name)
            publish_report(
                f"folders that {self.name} no longer needs", [table.steps.folder]
            )

    def _lay_out(self, step: int, df: DataFrame) -> None:
        """Open the base table whose layout starts at ``step``, initialising it from ``df`` if not yet written."""
        folder = f"{self.folder}/stored/from-{step}"
        layout = load_or_compute_json(
            self.spark, f"{folder}/_layout.json", lambda: _choose_bucket_layout(df)
        )
        self._restripe_at = REBUCKET_GROWTH_FACTOR * max(
            layout["n_rows"], MIN_ROWS_PER_BUCKET
        )
        self._bucket = expr(
            f"pmod({KEY} div {layout['stripe_width']}, {layout['n_buckets']})"
        )
        self.stored = CopyOnWriteTable(
            self.spark, f"{self.name}_stored_{step}", folder, self._schema
        )
        if self.stored.last_step() < 0:
            self.stored.write(
                step,
                df.withColumn("bucket", self._bucket).hint("rebalance", "bucket"),
                self._bucket,
            )

    def _start_collecting(self) -> None:
        """Count the base table's rows and open the table of changes since its last step."""
        step, self._n_rows = self.stored.last_step(), self.stored.read().count()
        folder = f"{self.folder}/changes-after-{step}"
        self.changes = CopyOnWriteTable(
            self.spark, f"{self.name}_changes_{step}", folder, self._schema
        )


def _select_latest_versions(versions: DataFrame) -> DataFrame:
    return get_latest_versions(versions).select(COLUMNS)


def _choose_bucket_layout(listings: DataFrame) -> dict[str, int]:
    """Split the current id range into equal-width buckets, and reserve the same number for future ids."""
    n_rows, min_id, max_id = listings.agg(count("*"), F.min(KEY), F.max(KEY)).first()
    n_initial_buckets = min(n_rows // MIN_ROWS_PER_BUCKET + 1, MAX_INITIAL_BUCKETS)
    width = (max_id - min_id) // n_initial_buckets + 1 if n_rows else 0
    return {
        "n_rows": n_rows,
        "stripe_width": min(max(width, MIN_ROWS_PER_BUCKET), 2**62),
        "n_buckets": 2 * n_initial_buckets,
    }
