"""Shared streaming helpers for writing to sinks, deduplication and running aggregates."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from forecourt.functions.columns import column
from forecourt.reporting import publish_report
from forecourt.session import default_settings
from forecourt.sources.stepwise import AppendedTable, CopyOnWriteTable

# Deduplication state holds every message id ever seen, so it must be stored on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available_batches(
    stream: DataFrame, work_dir: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``write_batch`` on each micro-batch available since the checkpoint in ``work_dir``, then stop.

    After a restart, the last batch may be replayed with the same batch id.
    """
    spark = stream.sparkSession
    publish_report("work folder", work_dir)
    defaults = ROCKSDB_STATE_SETTINGS
    if spark.sparkContext.master.startswith("local"):
        defaults = defaults | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(availableNow=True)
        .foreachBatch(write_batch)
    )
    with default_settings(spark, defaults):
        query = writer.start(checkpointLocation=f"{work_dir}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it, however late its duplicates arrive.

    Uses an aggregation because ``dropDuplicates`` shuffles every duplicate. Partial aggregation combines
    duplicates before the shuffle, so a heavily duplicated message cannot overload a single task.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*map(column, stream.columns))
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def route_to_sinks(
    stream: DataFrame,
    work_dir: str,
    sinks: Mapping[str, Callable[[DataFrame], DataFrame]],
    catalog_names: Mapping[str, str],
) -> list[DataFrame]:
    """Apply each sink's transform to the stream, append the result to ``work_dir/<sink>`` and return the tables.

    Writes are exactly-once, even across restarts. Sinks in ``catalog_names`` are published to the catalog.
    """
    tables = {
        sink: AppendedTable(
            stream.sparkSession, f"{work_dir}/{sink}", transform(stream).schema
        )
        for sink, transform in sinks.items()
    }

    def publish_tables() -> None:
        for sink, table_name in catalog_names.items():
            tables[sink].publish(table_name)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if all(table.has(batch_id) for table in tables.values()):
                _replay_batch(batch_df)
            for sink, transform in sinks.items():
                tables[sink].write(batch_id, transform(batch_df))
        finally:
            batch_df.unpersist()
        # Publishing lists the whole folder, so avoid doing it for every batch.
        if batch_id == 0:
            publish_tables()

    process_available_batches(stream, work_dir, append_batch)
    publish_tables()
    return [table.read() for table in tables.values()]


def maintain_running_totals(
    stream: DataFrame,
    work_dir: str,
    table_name: str,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    derive: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> DataFrame:
    """Incrementally update additive aggregates per key in the catalog table ``table_name`` and return it.

    Each batch's ``sums`` are added to the stored totals, and ``derive`` adds derived columns
    such as means. Sums are order-independent, so late rows need no watermark.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*(expr.alias(name) for name, expr in sums.items()))

    table = CopyOnWriteTable(
        stream.sparkSession,
        table_name,
        f"{work_dir}/totals",
        derive(aggregate(stream)).schema,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_step() >= batch_id:
            _replay_batch(batch_df)
        else:
            partial_totals = aggregate(batch_df).unionByName(
                table.read().select(*keys, *sums)
            )
            table.write(
                batch_id,
                derive(
                    partial_totals.groupBy(*keys).agg(
                        *(F.sum(name).alias(name) for name in sums)
                    )
                ),
            )
        table.publish()

    process_available_batches(stream, work_dir, merge_batch)
    table.publish()
    return table.read()


def _replay_batch(batch_df: DataFrame) -> None:
    """Run an already written batch through the noop sink, so the state store is still updated."""
    batch_df.write.format("noop").mode("append").save()
