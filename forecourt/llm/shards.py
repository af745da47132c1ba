"""Shuffle large numbers of small records as compressed Arrow payloads.

One Spark row per record is too expensive for operators that emit a record every few words. Instead,
each task packs the records for a shard into one compressed Arrow table, and Spark shuffles those.

Payloads are sorted by content before deserialization, so a retried task produces identical output.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.arrays import run_offsets
from forecourt.llm.corpus import limit_arrow_batch_size

# Target in-memory size of a shard, and how much a task buffers before serializing.
SHARD_BYTES = 16 << 20
BUFFER_BYTES = 16 << 20

# Maximum destinations per task. Higher shard counts use a multi-hop shuffle, so that
# payloads stay large.
FAN_OUT = 1 << 11
MAX_PARTITIONS = 1 << 17

PAYLOAD_SCHEMA = "destination bigint, payload binary"

TableTransform = Callable[[pa.Table], pa.Table]


def shard_count(spark: SparkSession, n_bytes: float) -> int:
    """Return the number of shards needed for each to fit in memory and to use all available cores."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_bytes / SHARD_BYTES))


@dataclass(frozen=True)
class Shards:
    """Serialized records routed by their ``shard`` column, whose values must be less than ``n_shards``."""

    parcels: DataFrame
    n_shards: int

    @classmethod
    def scatter(
        cls,
        df: DataFrame,
        emit: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]],
        n_shards: int,
        combine: TableTransform | None = None,
    ) -> "Shards":
        """Apply ``emit`` to each partition and shard its output. ``combine`` pre-aggregates before each hop."""
        limit_arrow_batch_size(df.sparkSession)
        first_span, *next_spans = _shard_spans_per_hop(n_shards)
        payloads = df.mapInArrow(
            lambda batches: _pack_payloads(emit(batches), first_span, combine),
            PAYLOAD_SCHEMA,
        )
        return cls(_shuffle_payloads(payloads, n_shards, next_spans, combine), n_shards)

    def rescatter(self, transform: TableTransform, n_shards: int) -> "Shards":
        """Apply ``transform`` to each shard and reshard its output."""
        first_span, *next_spans = _shard_spans_per_hop(n_shards)

        def repack(group: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [
                    _build_payload_batch([], []),
                    *_pack_payloads(
                        [transform(_merge_payloads(group))], first_span, None
                    ),
                ]
            )

        return Shards(
            _shuffle_payloads(
                self._groups().applyInArrow(repack, PAYLOAD_SCHEMA),
                n_shards,
                next_spans,
                None,
            ),
            n_shards,
        )

    def gather(self, transform: TableTransform, schema: str) -> DataFrame:
        """Apply ``transform`` to each non-empty shard and return the results as a DataFrame."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return self._groups().applyInArrow(
            lambda group: transform(_merge_payloads(group)).cast(arrow_schema), schema
        )

    def _groups(self) -> GroupedData:
        payloads = self.parcels.withColumn(
            "destination", col("destination").cast("int")
        )
        return payloads.repartitionById(
            min(self.n_shards, MAX_PARTITIONS), "destination"
        ).groupBy("destination")


def _shard_spans_per_hop(n_shards: int) -> list[int]:
    """Return the number of consecutive shards that share a payload at each hop."""
    spans = [1]
    while spans[0] * FAN_OUT < n_shards:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _shuffle_payloads(
    payloads: DataFrame, n_shards: int, spans: list[int], combine: TableTransform | None
) -> DataFrame:
    """Shuffle and split payloads at each hop. Payloads for a span of N shards are spread over N tasks."""
    if not spans:
        return payloads
    width = spans[0] * FAN_OUT
    partition_id = col("destination") * width + pmod(
        xxhash64(spark_partition_id()), lit(width)
    )
    shuffled = payloads.repartitionById(
        min(n_shards, MAX_PARTITIONS), partition_id.cast("int")
    ).sortWithinPartitions("payload")
    repacked = shuffled.mapInArrow(
        lambda batches: _pack_payloads(
            _deserialize_payloads(batches), spans[0], combine
        ),
        PAYLOAD_SCHEMA,
    )
    return _shuffle_payloads(repacked, n_shards, spans[1:], combine)


def _pack_payloads(
    tables: Iterable[pa.Table], span: int, combine: TableTransform | None
) -> Iterator[pa.RecordBatch]:
    for records in _buffer_tables(tables):
        records = combine(records) if combine else records
        destinations = records["shard"].to_numpy() // span
        order = np.argsort(
            destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
            kind="stable",
        )
        offsets = run_offsets(destinations[order])
        payloads = [
            _serialize_records(records.take(order[start:end]))
            for start, end in pairwise(offsets)
        ]
        yield _build_payload_batch(destinations[order[offsets[:-1]]], payloads)


def _buffer_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for table in tables:
        if table.num_rows:
            buffer.append(table)
            n_bytes += table.nbytes
        if n_bytes >= BUFFER_BYTES:
            combined = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            n_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _build_payload_batch(
    destinations: Iterable[int], payloads: list[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "destination": pa.array(destinations, pa.int64()),
            "payload": pa.array(payloads, "binary"),
        }
    )


def _serialize_records(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()


def _deserialize_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for payload in batch["payload"]:
            yield pa.ipc.open_stream(payload.as_py(), options=options).read_all()


def _merge_payloads(group: pa.Table) -> pa.Table:
    return pa.concat_tables(
        _deserialize_payloads(group.sort_by("payload").to_batches())
    ).combine_chunks()
