"""Helpers for quoting column names and building small literal lookups."""

import json
import zlib
from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    from_json,
    get,
    inline,
    lit,
    map_from_arrays,
    named_struct,
    try_element_at,
)

# Spark map lookups are linear scans, so larger maps are split into hash buckets of about this size.
ENTRIES_PER_BUCKET = 16


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array. Unlike ``F.array``, it is a single plan node regardless of length."""
    return from_json(
        lit(json.dumps(list(values))), f"array<{element_type}>", {"mode": "FAILFAST"}
    )


def index_of(value: Column, candidates: Iterable[str]) -> Column:
    """Return the zero-based index of ``value`` in ``candidates``, or null if it is not found."""
    return map_lookup(
        value, {candidate: index for index, candidate in enumerate(candidates)}, "int"
    )


def map_lookup(
    key: Column,
    mapping: Mapping[str, object],
    value_type: str,
    key_type: str = "string",
) -> Column:
    """Look up ``key`` in a constant mapping, returning null if absent. Keys are compared as ``key_type``.

    With string keys, the per-row cost is independent of the mapping size.
    """
    if key_type == "string" and len(mapping) > ENTRIES_PER_BUCKET:
        buckets = [{} for _ in range(len(mapping) // ENTRIES_PER_BUCKET + 1)]
        key_str = key.cast("string")
        for name, value in mapping.items():
            buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
        bucket = get(
            literal_array(buckets, f"map<string, {value_type}>"),
            (crc32(key_str) % len(buckets)).cast("int"),
        )
        return try_element_at(bucket, key_str)
    keys = literal_array(mapping, "string").cast(f"array<{key_type}>")
    return try_element_at(
        map_from_arrays(keys, literal_array(mapping.values(), value_type)),
        key.cast(key_type),
    )


def explode_metrics(
    metrics_by_name: Mapping[str, Mapping[str, Column]], key: str = "column_name"
) -> Column:
    """Build a generator that emits one row per entry: its name in the ``key`` column, then its metrics.

    All entries must list the same metrics in the same order.
    """
    field_names = [
        lit(field_name) for field_name in [key, *next(iter(metrics_by_name.values()))]
    ]
    structs = [
        named_struct(
            *chain.from_iterable(
                zip(field_names, [lit(name), *metrics.values()], strict=True)
            )
        )
        for name, metrics in metrics_by_name.items()
    ]
    return inline(array(*structs))
