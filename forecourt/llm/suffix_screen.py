"""A prefilter that drops most non-duplicate suffixes before the suffix trees are built.

Each window of words has an anchor (minimizer): the shorter n-gram inside it with the smallest hash. Equal
windows have equal anchors, and adjacent windows usually share one, so there are few anchors to compare.
Every window whose anchor occurs in at least two documents is a candidate. This includes all duplicate
windows but also many false positives, so candidates still need to be verified.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.arrays import (
    columns_to_numpy,
    min_by_group,
    mix64,
    segment_ids,
    concat_ranges,
    run_offsets,
    spread,
)
from forecourt.llm.shards import Shards, shard_count
from forecourt.llm.spans import gather_spans
from forecourt.llm.text import (
    Words,
    dedup_within_batches,
    shingle_hashes,
    slice_batches,
)

# Estimated bytes of anchor records per byte of prose, and the fraction that typically passes the filter.
ANCHOR_BYTES_PER_BYTE = 1.2
PASSING_SHARE = 0.5


def find_candidate_spans(texts: DataFrame, n_bytes: int, window: int) -> DataFrame:
    """Return per-document spans covering the start of every window that also occurs in another document."""
    n_shards = shard_count(texts.sparkSession, n_bytes * ANCHOR_BYTES_PER_BYTE)
    emit = partial(_extract_anchors, window=window, n_shards=n_shards)
    combine = partial(_resolve_local_anchors, n_shards=n_shards)
    anchor_shards = Shards.scatter(texts, emit, n_shards, combine)
    n_span_shards = shard_count(
        texts.sparkSession, n_bytes * ANCHOR_BYTES_PER_BYTE * PASSING_SHARE
    )
    return gather_spans(
        anchor_shards,
        lambda shard: shard.filter(_flag_shared_anchors(shard)[0]),
        n_span_shards,
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int, n_shards: int
) -> Iterator[pa.Table]:
    anchor_length = max(1, window // 2)
    for batch in slice_batches(dedup_within_batches(batches)):
        words = Words.of(batch["text"])
        shingles = shingle_hashes(words.hashes(), anchor_length)
        min_hashes = shingles.copy()
        for step in range(1, window - anchor_length + 1):
            np.minimum(min_hashes[:-step], shingles[step:], out=min_hashes[:-step])
        n_windows = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        text_idx = segment_ids(n_windows)
        offsets = run_offsets(min_hashes[starts], text_idx)
        starts = starts[offsets[:-1]]
        text_idx = text_idx[offsets[:-1]]
        yield pa.table(
            {
                "shard": spread(n_shards, min_hashes[starts]).astype(np.int32),
                "is_shared": np.zeros(len(starts), bool),
                "anchor": min_hashes[starts].astype(np.uint32),
                "doc": batch["doc"].take(text_idx),
                "variant": batch["variant"].take(text_idx),
                "start": (starts - words.offsets[text_idx]).astype(np.int32),
                "length": np.diff(offsets).astype(np.int32),
            }
        )


def _flag_shared_anchors(records: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the records whose anchor is known to occur in multiple documents, and their anchor group ids."""
    shard, anchor, already_shared = columns_to_numpy(
        records, "shard", "anchor", "is_shared"
    )
    group_ids, distinct_anchors = pd.factorize(
        mix64(shard.astype(np.int64) << 32 | anchor), size_hint=len(anchor)
    )
    is_shared = np.zeros(len(distinct_anchors), bool)
    for key_values in columns_to_numpy(records, "doc", "variant"):
        is_shared[
            group_ids[
                already_shared | (key_values != min_by_group(key_values, group_ids))
            ]
        ] = True
    return is_shared[group_ids], group_ids


def _resolve_local_anchors(records: pa.Table, n_shards: int) -> pa.Table:
    """Flag shared anchors before the shuffle. Only one record must reach the anchor's shard, so spread the rest."""
    is_shared, group_ids = _flag_shared_anchors(records)
    rows = np.arange(len(group_ids))
    shard = records["shard"].to_numpy().copy()
    extra_rows = np.flatnonzero(is_shared & (rows != min_by_group(rows, group_ids)))
    shard[extra_rows] = spread(
        n_shards, *columns_to_numpy(records.take(extra_rows), "doc", "variant", "start")
    )
    return records.set_column(0, "shard", [shard]).set_column(
        1, "is_shared", [is_shared]
    )
