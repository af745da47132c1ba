"""Skew-aware joins against lookup tables of any size."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    equal_null,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, NumericType, StringType

from forecourt.functions.columns import column, literal_array
from forecourt.storage import checkpoint

BROADCAST_BYTES = 64 << 20
FIELD_BYTES = 16
ELEMENT_BYTES = 9

# Maximum build-side size per task in a shuffle hash join.
HASH_TABLE_BYTES = 64 << 20

# Target partition size when coalescing a checkpointed lookup table.
BYTES_PER_TASK = 4 << 20

# Number of hash buckets for key counts, which bounds the data collected to the driver.
KEY_SLOTS = 1 << 16
ROWS_PER_SALT = 1_000_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key and a conservative estimate of its in-memory size."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def measure(cls, table: DataFrame) -> "Lookup":
        """Checkpoint a table and estimate its size."""
        checkpointed_df = checkpoint(table)
        n_bytes = (
            checkpointed_df.agg(F.sum(estimate_row_bytes(checkpointed_df))).first()[0]
            or 0
        )
        return cls(checkpointed_df.coalesce(n_bytes // BYTES_PER_TASK + 1), n_bytes)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= BROADCAST_BYTES

    @property
    def _shuffled_join(self) -> str:
        """The join hint. Prefers shuffle hash, which avoids sorting and spilling, if each partition fits in memory."""
        n_partitions = int(
            self.table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            "shuffle_hash"
            if self.n_bytes <= n_partitions * HASH_TABLE_BYTES
            else "merge"
        )

    def attach_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Add the lookup table's non-key columns to ``df`` using an inner or left join.

        Small tables are broadcast. Large tables use a shuffle join with hot keys salted
        to keep partitions balanced.
        """
        aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
        lookup_df = self.table.withColumnsRenamed(aliases)
        equal = equal_null if match_nulls else operator.eq
        conditions = [equal(column(key), col(alias)) for key, alias in aliases.items()]
        if self.is_small:
            return df.join(broadcast(lookup_df), conditions, how).drop(
                *aliases.values()
            )

        row_bucket = _hash_slot([column(key) for key in keys])
        lookup_bucket = _hash_slot(
            [
                col(alias).try_cast(df.schema[key].dataType)
                for key, alias in aliases.items()
            ]
        )
        salt_counts = literal_array(_salt_counts_by_slot(df, row_bucket), "int")
        # Salting by input partition ID is deterministic across task retries and also spreads out duplicate rows.
        salted_df = df.withColumn(
            "_salt", spark_partition_id() % get(salt_counts, row_bucket)
        )
        replicated_df = lookup_df.withColumn(
            "_copy", explode(sequence(lit(0), get(salt_counts, lookup_bucket) - 1))
        )
        joined_df = salted_df.join(
            replicated_df.hint(self._shuffled_join),
            [*conditions, col("_salt") == col("_copy")],
            how,
        )
        return joined_df.drop("_salt", "_copy", *aliases.values())


def estimate_row_bytes(table: DataFrame) -> Column:
    """Conservatively estimate the hash table footprint of a row of scalars and numeric arrays."""
    size = lit(FIELD_BYTES * (len(table.columns) + 1)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += 2 * coalesce(octet_length(column(field.name)), lit(0)).cast(
                "bigint"
            )
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            size += ELEMENT_BYTES * coalesce(
                array_size(column(field.name)), lit(0)
            ).cast("bigint")
    return size


def _hash_slot(keys: Sequence[Column]) -> Column:
    return pmod(xxhash64(*keys), lit(KEY_SLOTS)).cast("int")


def _salt_counts_by_slot(df: DataFrame, bucket: Column) -> list[int]:
    """Return the number of salts per hash bucket. Replication grows the lookup table by at most 25%."""
    counts = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = max(ROWS_PER_SALT, 4 * sum(counts.values()) // KEY_SLOTS)
    return [
        counts.get(bucket_id, 0) // rows_per_salt + 1 for bucket_id in range(KEY_SLOTS)
    ]
